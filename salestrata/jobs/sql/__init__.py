"""Reference DuckDB queries that compute the jobs' expected output from the input tables.

The queries favour obvious correctness over performance; the tests compare each job with its
reference query. Columns that SQL can't reproduce are omitted: file paths, load timestamps,
estimates and predictions.
"""

import re
from importlib import resources

# Shared CTEs that queries can reference by name. Each may depend on those listed before it.
_VIEWS = (
    "typed_lines",
    "typed_extracts",
    "typed_updates",
    "csv_rows",
    "csv_headers",
    "csv_records",
    "landing_records",
    "landing_order_days",
    "export_rows",
    "order_source",
    "extract_source",
    "extract_stretches",
    "order_versions",
    "judged_versions",
    "opened_versions",
    "merged_history",
    "current_orders",
    "text_cells",
    "complete_lines",
    "updated_lines",
    "counted_lines",
    "customer_activity",
    "account_clusters",
)


def _read_resource(*path: str) -> str:
    return (
        resources.files(__package__).joinpath(*path).read_text(encoding="utf-8").strip()
    )


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on, directly or transitively."""
    sql_to_scan, ctes = query, []
    for view in reversed(_VIEWS):
        if re.search(rf"\b{view}\b", sql_to_scan):
            ctes.insert(0, f"{view} AS (\n{_read_resource('views', f'{view}.sql')}\n)")
            sql_to_scan += f"\n{ctes[0]}"
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query


def has_statement(job: str) -> bool:
    """Return whether the job has a reference query for at least some of its columns."""
    return resources.files(__package__).joinpath(f"{job}.sql").is_file()


def build_statement(job: str) -> str:
    """Build the job's reference query, including the CTEs it depends on."""
    return prepend_ctes(_read_resource(f"{job}.sql"))
