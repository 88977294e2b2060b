"""Runnable jobs.

Every public function in these modules takes a SparkSession and the folder of the input tables, and
returns its result as a DataFrame. Jobs that publish tables or extracts also take ``out_dir``, which
defaults to a new folder under ``spark.checkpoint.dir``. Any jobs can share an ``out_dir``.
A job retains only the intermediate tables that its result depends on.

Unless a job says otherwise, rows are deduplicated on all raw columns, names are matched exactly,
and amounts that cannot be parsed as numbers become null.

Where a job's result can be expressed in SQL, ``sql/<job>.sql`` holds a DuckDB reference query that
the tests validate the job against.
"""

from importlib.resources import files

_SQL_FOLDER = files(__name__) / "sql"


def with_shared_subqueries(statement: str) -> str:
    """Prepend the CTEs from ``sql/_shared.sql`` to make a statement self-contained."""
    shared_ctes = (_SQL_FOLDER / "_shared.sql").read_text(encoding="utf-8")
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{statement})"


def load_sql_statements() -> dict[str, str]:
    """Load the self-contained reference queries over the input tables, keyed by job name."""
    return {
        path.name.removesuffix(".sql"): with_shared_subqueries(
            path.read_text(encoding="utf-8")
        )
        for path in sorted(_SQL_FOLDER.iterdir(), key=lambda path: path.name)
        if not path.name.startswith("_")
    }
