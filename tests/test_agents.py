"""Test user agent parsing against hand-labelled examples."""

import hashlib

import pytest

from cartwake.operators import agents
from cartwake.operators.agent_rules import RuleSet, classify_agents
from cartwake.queries.agents import ua_browser, ua_long_tail_parse
from tests.building import make_df

WINDOWS = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) Chrome/120.0.1.9 Safari/537.36"
IPHONE = "Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) AppleWebKit/605.1.15"
ANDROID = "Mozilla/5.0 (Linux; Android 13; {}) Chrome/119.0.3 {}Safari/537.36"
WEB_VIEW = ANDROID.format("Redmi 9; wv", "Mobile ")
NO_DEVICE = ("Other", None, None)
PHONE = {"is_mobile", "is_touch_capable"}
TABLET = {"is_tablet", "is_touch_capable"}

# Maps each user agent to its expected browser, OS, device and the flags that are true.
COMMON_AGENT_CASES = {
    WINDOWS: (("Chrome", "120.0.1"), ("Windows", "10"), NO_DEVICE, {"is_pc"}),
    f"{WINDOWS} Edg/120.0.2": (
        ("Edge", "120.0.2"),
        ("Windows", "10"),
        NO_DEVICE,
        {"is_pc"},
    ),
    f"{IPHONE} Version/17.2 Mobile/15E148 Safari/604.1": (
        ("Mobile Safari", "17.2"),
        ("iOS", "17.2"),
        ("iPhone", "Apple", "iPhone"),
        PHONE,
    ),
    ANDROID.format("SM-X700 Build/TP1A", ""): (
        ("Chrome", "119.0.3"),
        ("Android", "13"),
        ("Samsung SM-X700", "Samsung", "SM-X700"),
        TABLET,
    ),
    ANDROID.format("Nexus 5X", "Mobile ")
    + " (compatible; ExampleBot/2.1)": (
        ("ExampleBot", "2.1"),
        ("Android", "13"),
        ("Spider", None, None),
        PHONE | {"is_bot"},
    ),
    "robots/1 chrome/2": (("Other", ""), ("Other", ""), NO_DEVICE, set()),
    "": ((None, None), (None, None), (None, None, None), set()),
    None: ((None, None), (None, None), (None, None, None), set()),
}

RARE_AGENT_COLUMNS = (
    "browser_family",
    "browser_version",
    "client_kind",
    "os_family",
    "device_brand",
    "device_class",
)
RARE_AGENT_CASES = {
    f"{IPHONE} Mobile/15E148 Instagram 312.1.0.34": (
        "Instagram",
        "312.1.0",
        "in_app",
        "iOS",
        "Apple",
        "mobile",
    ),
    f"{WINDOWS} Vivaldi/6.5": ("Vivaldi", "6.5", "browser", "Windows", None, "pc"),
    "Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko": (
        "IE",
        "11.0",
        "browser",
        "Windows",
        None,
        "pc",
    ),
    WEB_VIEW: (
        "Chrome Mobile WebView",
        "119.0.3",
        "in_app",
        "Android",
        "Xiaomi",
        "mobile",
    ),
    "Mozilla/5.0 (SMART-TV; Linux; Tizen 6.0)": (
        "Other",
        "",
        "other",
        "Tizen",
        None,
        "tv",
    ),
    "CURL/8.4.0": ("CURL", "8.4.0", "library", "Other", None, "bot"),
    "?" * 5000: ("Other", "", "other", "Other", None, "other"),
    None: ("Other", "", "other", "Other", None, "other"),
}


def collect_agent_attributes(spark, parse_agents, user_agents) -> dict:
    return {
        row.user_agent: row
        for row in parse_agents(
            make_df(spark, zip(user_agents), "user_agent string")
        ).collect()
    }


def test_parses_all_attributes_of_common_agents(spark):
    for agent, row in collect_agent_attributes(
        spark, agents.with_agent_attributes, COMMON_AGENT_CASES
    ).items():
        attributes = (
            tuple(row[column] for column in group)
            for group in (
                agents.BROWSER_COLUMNS,
                agents.OS_COLUMNS,
                agents.DEVICE_COLUMNS,
            )
        )
        assert (
            *attributes,
            {flag for flag in agents.FLAG_COLUMNS if row[flag]},
        ) == COMMON_AGENT_CASES[agent]
        assert None not in [row[flag] for flag in agents.FLAG_COLUMNS]
        assert row.user_agent_id == (
            hashlib.md5(agent.encode()).hexdigest() if agent else None
        )


def test_bundled_rules_classify_rare_agents(spark):
    rows_by_agent = collect_agent_attributes(spark, classify_agents, RARE_AGENT_CASES)
    assert {
        agent: tuple(row[column] for column in RARE_AGENT_COLUMNS)
        for agent, row in rows_by_agent.items()
    } == RARE_AGENT_CASES


def test_custom_rules_replace_bundled_rules(spark):
    rules = RuleSet.from_toml("""
        browser = [{ pattern = 'till-(\\w+)/{version}', family = "Shop's $1 till", version = "$2", kind = "in_app" }]
        system = [{ pattern = 'till', family = "TillOS", kind = "pc" }]
        device = [{ pattern = 'till', brand = "Acme" }]""")
    (row,) = collect_agent_attributes(
        spark, lambda df: classify_agents(df, rules), ["Till-north/4.2"]
    ).values()
    assert tuple(row[column] for column in RARE_AGENT_COLUMNS) == (
        "Shop's north till",
        "4.2",
        "in_app",
        "TillOS",
        "Acme",
        "pc",
    )


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="no system rules"):
        RuleSet({"browser": [{"pattern": "a"}]})
    with pytest.raises(ValueError, match="needs a pattern"):
        RuleSet({"browser": [{"pattern": "a", "colour": "red"}]})


def test_full_rules_leave_fewer_agents_unknown(spark, sample_dir):
    is_unknown = "browser_family = 'Other'"
    full_rules_df = ua_long_tail_parse(spark, sample_dir)
    common_rules_df = ua_browser(spark, sample_dir).where("user_agent <> ''")
    assert full_rules_df.count() == common_rules_df.count()
    assert (
        full_rules_df.where(is_unknown).count()
        < common_rules_df.where(is_unknown).count()
    )
