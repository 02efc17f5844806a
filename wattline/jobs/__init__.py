"""Entry points ``(spark, root) -> DataFrame`` over the stored tables.

``root`` is the folder holding the tables (``<root>/<name>.parquet``).  Each
job reads what it needs, runs with the defaults shown in its signature and
returns a lazy DataFrame; nothing is collected.  Jobs that must store
results (snapshots, appended tables, models) write under the session's
shared checkpoint folder unless an output folder is given.

Several jobs have a ``.sql`` file beside their module: a DuckDB statement
over the same tables (registered as views under their names) that states
the job's result independently, used by the test suite.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def check_sql(name: str) -> str:
    """The DuckDB statement stating the result of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
