"""Data quality checks for a built warehouse."""

from playtrace.plans.build import MARTS, STAGE_TABLES
from playtrace.quality.suites import suite_results
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse

AUDITED_LOGS = ("event_session", "fact_session", "event_transaction", "dim_players")


def audit_warehouse(warehouse: Warehouse, logs: Logs) -> bool:
    """Run every data quality rule, write ``rule_results``, and return whether all rules passed.

    Sources are validated from the raw logs, because unparseable timestamps have already been
    converted to null in the warehouse. The validated tables are not modified.
    """
    tables = {name: logs.as_delivered(name) for name in (*AUDITED_LOGS, "dim_products")}
    tables |= {name: warehouse.read(name) for name in (*STAGE_TABLES, *MARTS)}
    results_table = warehouse["rule_results"]
    results_table.replace(suite_results(tables))
    return results_table.read().filter("not passed").isEmpty()
