"""Data lake layout: the tables under the lake root, with their keys and partitioning."""

from pyspark.sql import SparkSession

from cartwake.schemas import DAILY_KEY, ORDER_KEY
from cartwake.session import new_work_dir
from cartwake.sources.table import TableLayout, Table

PLAIN = TableLayout()
BY_DAY = TableLayout(partition_by=("event_day",))

# Directory for the dashboard tables, which are published atomically as a `Release`.
GOLD = "gold"

TABLE_LAYOUTS = {
    # Written by ingestion and export.
    "staged_events": PLAIN,
    "bronze_events": PLAIN,
    "user_agents": PLAIN,
    # Also written by the crawler. A stale batch that read a product as pending must not overwrite its crawl result.
    "product_catalog": TableLayout(key=("product_id",), preferred="is_crawl"),
    # Written by batch jobs.
    "crawl_results": PLAIN,
    "product_dim": PLAIN,
    "user_agent_dim": PLAIN,
    "ip_ranges": PLAIN,
    "ip_ranges_entries": PLAIN,
    "ip_ranges_buckets": PLAIN,
    "dual_stack_ranges": PLAIN,
    "dual_stack_ranges_entries": PLAIN,
    "dual_stack_ranges_buckets": PLAIN,
    "agent_rules": PLAIN,
    "silver_events": BY_DAY,
    "customers": TableLayout(key=("customer",)),
    "order_lines": PLAIN,
    "repaired_events": PLAIN,
    "order_ledger": TableLayout(key=ORDER_KEY),
    "revenue_daily": TableLayout(key=DAILY_KEY),
    "revenue_by_country": PLAIN,
    "visitor_sketches": PLAIN,
    "quarantined_events": PLAIN,
    "quarantined_messages": PLAIN,
    "quarantined_range_lines": PLAIN,
    "unrepaired_messages": PLAIN,
    # Written by the other streaming jobs.
    "live_silver_events": BY_DAY,
    "live_order_ledger": TableLayout(key=ORDER_KEY),
    "live_revenue_daily": TableLayout(key=DAILY_KEY),
    "live_sessions": TableLayout(key=("device_id", "first_second")),
    "live_quarantined_messages": PLAIN,
    "trending_products": TableLayout(key=("window_second", "view_rank")),
    "product_contacts": PLAIN,
    "views_before_orders": PLAIN,
}


class Lake:
    """The tables under a root directory, accessed by their names in `TABLE_LAYOUTS`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake in the cluster's shared checkpoint directory."""
        return cls(spark, new_work_dir(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables.setdefault(
                name, Table(self.spark, self.path(name), TABLE_LAYOUTS[name])
            )
        return self._tables[name]
