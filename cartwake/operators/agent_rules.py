"""Classify long-tail user agents with a configurable rule set.

In addition to the common families in `agents`, the bundled `agent_rules.toml` covers in-app web views,
HTTP libraries, regional browsers, TVs and handset manufacturers. Matching is case-insensitive. Evaluating
a hundred patterns per event is too expensive, so apply them to distinct user agents.
"""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.sql_text import case_when_sql, let_sql, quote_literal
from cartwake.operators.agents import UNKNOWN

SECTIONS = {
    "browser": ("family", "version", "kind"),
    "system": ("family", "version", "kind"),
    "device": ("brand", "model", "kind"),
}
_VERSION = r"(\d+(?:[._]\d+){0,2})"

type Rule = Mapping[str, str]


@dataclass(frozen=True)
class RuleSet:
    """Ordered rules for each of the `SECTIONS`. See the bundled `agent_rules.toml` for the rule format."""

    sections: Mapping[str, Sequence[Rule]]

    def __post_init__(self) -> None:
        for section, fields in SECTIONS.items():
            if not self.sections.get(section):
                raise ValueError(f"the rule set has no {section} rules")
            for rule in self.sections[section]:
                if "pattern" not in rule or not rule.keys() <= {"pattern", *fields}:
                    raise ValueError(
                        f"a {section} rule needs a pattern and may set {', '.join(fields)}: {rule}"
                    )

    @classmethod
    def from_toml(cls, text: str) -> "RuleSet":
        return cls(tomllib.loads(text))

    @classmethod
    def bundled(cls) -> "RuleSet":
        return cls.from_toml(
            resources.files(__package__).joinpath("agent_rules.toml").read_text("utf-8")
        )

    def first_match(self, section: str) -> Column:
        """Return a struct of values from the first rule in `section` matching `user_agent`, or null if none does."""
        cases = []
        for rule in self.sections[section]:
            pattern = quote_literal(
                "(?i)" + rule["pattern"].replace("{version}", _VERSION)
            )
            field_exprs = (
                f"{self._filled_in(rule.get(name), pattern)} AS {name}"
                for name in SECTIONS[section]
            )
            cases.append(
                (f"agent RLIKE {pattern}", f"struct({', '.join(field_exprs)})")
            )
        # `let_sql` forces interpreted evaluation. Generated code would exceed the JVM's method size limit.
        return F.expr(let_sql(case_when_sql(cases), agent="user_agent"))

    @staticmethod
    def _filled_in(template: str | None, pattern: str) -> str:
        if not template:
            return "string(NULL)"
        parts = (
            (
                f"regexp_extract(agent, {pattern}, {group})"
                if group
                else quote_literal(text)
            )
            for group, text in re.findall(r"\$(\d)|([^$]+|\$)", template)
        )
        return f"concat({', '.join(parts)})"


def classify_agents(agents: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Add browser, OS and device columns, plus `client_kind` and `device_class`, for each `user_agent`.

    If no rule matches, the family is `Other`, the version is empty, and the brand and model are null.
    """
    rules = rules or RuleSet.bundled()
    is_bot = "browser.kind IN ('crawler', 'library')"
    return agents.withColumns(
        {section: rules.first_match(section) for section in SECTIONS}
    ).selectExpr(
        *agents.columns,
        f"coalesce(browser.family, '{UNKNOWN}') AS browser_family",
        "coalesce(browser.version, '') AS browser_version",
        "coalesce(browser.kind, 'other') AS client_kind",
        f"coalesce(system.family, '{UNKNOWN}') AS os_family",
        "coalesce(translate(system.version, '_', '.'), '') AS os_version",
        "device.brand AS device_brand",
        "device.model AS device_model",
        f"if({is_bot}, 'bot', coalesce(device.kind, system.kind, 'other')) AS device_class",
    )
