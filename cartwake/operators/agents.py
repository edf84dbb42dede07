"""Parse common browser, OS and device families from user-agent strings.

The rules are substring checks and short regexes that run in Spark's generated code, so events can be
classified inline, without a shuffle or any state. A null or empty user agent yields null names and
false flags. Callers can supply `Override`s to correct rare user agents that are misclassified.
"""

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import empty_to_null, literal_map


class Browser(NamedTuple):
    """A browser rule that requires `token`, which precedes the version, and `second_token` if set."""

    token: str
    family: str
    mobile_family: str | None = None
    second_token: str | None = None


class System(NamedTuple):
    """An operating system rule that matches any of its `tokens`. `runs_on` is `handheld` or `desktop`."""

    tokens: tuple[str, ...]
    family: str
    runs_on: str
    version_after: str | None = None


class Override(NamedTuple):
    """Replacement `values` for selected `ATTRIBUTES` of user agents that contain `token` (case-sensitive)."""

    token: str
    values: Mapping[str, str | bool]


# Placeholder override value that resolves to the version following the override's token.
VERSION_AFTER_TOKEN = "{version}"

# The first match wins: Edge also sends Chrome's token, and Android also sends Linux's.
BROWSERS = (
    Browser("Edg/", "Edge"),
    Browser("OPR/", "Opera"),
    Browser("SamsungBrowser/", "Samsung Internet"),
    Browser("CriOS/", "Chrome Mobile iOS"),
    Browser("Firefox/", "Firefox", "Firefox Mobile"),
    Browser("Chrome/", "Chrome", "Chrome Mobile"),
    Browser("Version/", "Safari", "Mobile Safari", second_token="Safari/"),
)
SYSTEMS = (
    System(("Windows NT",), "Windows", "desktop", version_after="Windows NT"),
    System(("iPhone", "iPad"), "iOS", "handheld", version_after=" OS"),
    System(("Android",), "Android", "handheld", version_after="Android"),
    System(("CrOS",), "Chrome OS", "desktop"),
    System(("Mac OS X",), "Mac OS X", "desktop", version_after="Mac OS X"),
    System(("Linux",), "Linux", "desktop"),
)
# Windows reports its kernel version rather than its release name.
WINDOWS_RELEASES = {
    "10.0": "10",
    "6.3": "8.1",
    "6.2": "8",
    "6.1": "7",
    "6.0": "Vista",
    "5.1": "XP",
}
APPLE_DEVICES = {"iPhone": "iPhone", "iPad": "iPad", "Macintosh": "Mac"}
CRAWLER_SUFFIXES = ("bot/", "spider/", "crawler/")
UNKNOWN = "Other"

BROWSER_COLUMNS = ("browser_family", "browser_version")
OS_COLUMNS = ("os_family", "os_version")
DEVICE_COLUMNS = ("device_family", "device_brand", "device_model")
FLAG_COLUMNS = ("is_mobile", "is_tablet", "is_touch_capable", "is_pc", "is_bot")
ATTRIBUTES = (*BROWSER_COLUMNS, *OS_COLUMNS, *DEVICE_COLUMNS, *FLAG_COLUMNS)

_CRAWLER_TOKEN = f"(?<![A-Za-z])([A-Za-z]++/)(?<=(?i:{'|'.join(CRAWLER_SUFFIXES)}))"
_BROWSER_VERSION = r"^([0-9]+(?:\.[0-9]+){0,2})"
_SYSTEM_VERSION = "^ ([0-9]+(?:[._][0-9]+){0,2})"
_ANDROID_MODEL = r"Linux; Android(?s:.*?; (.*?))(?: Build/|[;)]|\z)"


def _contains_token(token: str, column: str = "_bytes") -> Column:
    # Spark searches binary columns several times faster than string columns.
    return F.contains(column, F.lit(token.encode()))


def _first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from `(condition, value)` pairs. It is null if no condition is true."""
    head, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*head))


def _has_user_agent() -> Column:
    return F.col("user_agent") != ""


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


def _version_after(token: Column | str, pattern: str) -> Column:
    """Extract the version after the first occurrence of the `token` column's value, or an empty string if absent."""
    prefix = F.call_function("substring_index", "user_agent", token, F.lit(1))
    suffix = F.substr(
        "_bytes", F.octet_length(prefix) + F.octet_length(token) + 1
    ).cast("string")
    return F.when(
        _has_user_agent(), F.coalesce(F.regexp_extract(suffix, pattern, 1), F.lit(""))
    )


def _base_exprs() -> dict[str, Column]:
    return {
        "user_agent_id": F.md5(empty_to_null("user_agent")),
        "is_bot": _is_true(
            reduce(
                or_,
                (
                    _contains_token(suffix, "_lower_bytes")
                    for suffix in CRAWLER_SUFFIXES
                ),
            )
        ),
        "_says_mobile": _contains_token("Mobile"),
    }


def _os_exprs() -> dict[str, Column]:
    family_cases = [
        (reduce(or_, map(_contains_token, rule.tokens)), rule.family)
        for rule in SYSTEMS
    ]
    version_tokens = literal_map(
        {rule.family: rule.version_after for rule in SYSTEMS if rule.version_after}
    )
    windows_release = F.when(
        F.col("os_family") == "Windows",
        literal_map(WINDOWS_RELEASES)[F.col("_os_number")],
    )
    return {
        "os_family": _first_match([*family_cases, (_has_user_agent(), UNKNOWN)]),
        "_os_token": version_tokens[F.col("os_family")],
        "_os_number": F.replace(
            _version_after("_os_token", _SYSTEM_VERSION), F.lit("_"), F.lit(".")
        ),
        "os_version": F.coalesce(windows_release, "_os_number"),
    }


def _browser_exprs() -> dict[str, Column]:
    token_cases = [
        (
            reduce(
                and_,
                map(_contains_token, filter(None, (rule.token, rule.second_token))),
            ),
            rule.token,
        )
        for rule in BROWSERS
    ]
    families = literal_map({rule.token: rule.family for rule in BROWSERS})
    mobile_families = literal_map(
        {rule.token: rule.mobile_family or rule.family for rule in BROWSERS}
    )
    family = F.coalesce(
        F.when(F.col("_says_mobile"), mobile_families).otherwise(families)[
            F.col("_token")
        ],
        F.lit(UNKNOWN),
    )
    return {
        "_token": _first_match(
            [
                (F.col("is_bot"), F.regexp_extract("user_agent", _CRAWLER_TOKEN, 1)),
                *token_cases,
            ]
        ),
        "browser_family": F.when(F.col("is_bot"), F.replace("_token", F.lit("/"))).when(
            _has_user_agent(), family
        ),
        "browser_version": _version_after("_token", _BROWSER_VERSION),
    }


def _device_exprs() -> dict[str, Column]:
    model = F.col("_model")
    android_model = F.regexp_extract("user_agent", _ANDROID_MODEL, 1)
    return {
        "_apple": _first_match(
            (_contains_token(token), name) for token, name in APPLE_DEVICES.items()
        ),
        "_model": F.when(~F.col("is_bot"), F.coalesce("_apple", android_model)),
        "device_model": empty_to_null(model),
        "device_brand": F.when(model == F.col("_apple"), "Apple").when(
            model.startswith("SM-"), "Samsung"
        ),
        "device_family": (
            F.when(F.col("is_bot"), "Spider")
            .when(
                F.col("device_brand") == "Samsung", F.concat(F.lit("Samsung "), model)
            )
            .when(_has_user_agent(), F.coalesce("device_model", F.lit(UNKNOWN)))
        ),
    }


def _flag_exprs() -> dict[str, Column]:
    os_family = F.col("os_family")

    def runs_on(form_factor: str) -> Column:
        return _is_true(
            os_family.isin(
                [rule.family for rule in SYSTEMS if rule.runs_on == form_factor]
            )
        )

    return {
        "is_tablet": _is_true(
            F.when(os_family == "iOS", _contains_token("iPad")).when(
                os_family == "Android", ~F.col("_says_mobile")
            )
        ),
        "is_mobile": runs_on("handheld") & ~F.col("is_tablet"),
        "is_touch_capable": F.col("is_mobile")
        | F.col("is_tablet")
        | _is_true(_contains_token("Touch")),
        "is_pc": runs_on("desktop") & ~F.col("is_bot"),
        "device_class": device_class(),
    }


def device_class() -> Column:
    """Return the first of `bot`, `tablet`, `mobile` and `pc` whose flag is set, defaulting to `other`."""
    return _first_match(
        (F.col(f"is_{name}"), name) for name in ("bot", "tablet", "mobile", "pc")
    ).otherwise("other")


def parse_overrides(text: str) -> list[Override]:
    """Parse overrides from TOML `[[rule]]` tables, each with a `token` and values for any of the `ATTRIBUTES`."""
    document, overrides = tomllib.loads(text), []
    if document.keys() - {"rule"}:
        raise ValueError("a rule file holds nothing but [[rule]] tables")
    for rule in document.get("rule", []):
        token = rule.get("token")
        values = {name: value for name, value in rule.items() if name != "token"}
        if not token or not isinstance(token, str):
            raise ValueError(f"a rule needs a token: {rule}")
        for name, value in values.items():
            if name not in ATTRIBUTES or not isinstance(
                value, bool if name in FLAG_COLUMNS else str
            ):
                raise ValueError(
                    f"the rule for {token!r} cannot set {name} to {value!r}"
                )
        overrides.append(Override(token, values))
    return overrides


def _apply_overrides(attribute: str, overrides: Sequence[Override]) -> Column:
    """Return the value from the first matching override that sets `attribute`, falling back to the existing value."""

    def resolve_value(token: str, value: str | bool) -> Column:
        return (
            _version_after(F.lit(token), _BROWSER_VERSION)
            if value == VERSION_AFTER_TOKEN
            else F.lit(value)
        )

    cases = [
        (_contains_token(token), resolve_value(token, values[attribute]))
        for token, values in overrides
        if attribute in values
    ]
    return (
        _first_match(cases).otherwise(F.col(attribute)) if cases else F.col(attribute)
    )


@cache
def _projection_stages() -> list[list[Column]]:
    """Build stages of aliased columns, each of which may reference earlier ones. Cached across micro-batches."""
    binary_exprs = {
        "_bytes": F.col("user_agent").cast("binary"),
        "_lower_bytes": F.lower("user_agent").cast("binary"),
    }
    stages = (
        binary_exprs,
        _base_exprs() | _os_exprs(),
        _browser_exprs() | _device_exprs() | _flag_exprs(),
    )
    return [[expr.alias(name) for name, expr in stage.items()] for stage in stages]


def with_agent_attributes(
    rows: DataFrame, overrides: Sequence[Override] = ()
) -> DataFrame:
    """Add `user_agent_id` (an MD5 hash), the twelve `ATTRIBUTES` and `device_class`, derived from `user_agent`.

    Versions have up to three components and are empty if absent. A crawler gets its own name as the browser
    family and `Spider` as the device family; it may also be flagged as mobile. `device_class` is the first match
    among `bot`, `tablet`, `mobile` and `pc`, otherwise `other`. Unused columns are pruned and never computed.
    `overrides` change only the attributes they specify, and `device_class` reflects the final flags.
    """
    enriched = rows
    for stage in _projection_stages():
        enriched = enriched.select("*", *stage)
    if overrides:
        enriched = enriched.withColumns(
            {name: _apply_overrides(name, overrides) for name in ATTRIBUTES}
        )
        enriched = enriched.withColumn("device_class", device_class())
    return enriched.select(*rows.columns, "user_agent_id", *ATTRIBUTES, "device_class")


def parse_user_agents(
    rows: DataFrame, *passthrough_cols: str, overrides: Sequence[Override] = ()
) -> DataFrame:
    """For each row with a user agent, return `passthrough_cols` and the agent's ID, raw string and `ATTRIBUTES`."""
    enriched = with_agent_attributes(
        rows.select(*passthrough_cols, "user_agent").where(_has_user_agent()), overrides
    )
    return enriched.selectExpr(
        *passthrough_cols, "user_agent_id", "user_agent AS user_agent_raw", *ATTRIBUTES
    )
