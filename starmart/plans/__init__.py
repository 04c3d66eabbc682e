"""Warehouse jobs: each is a function from DataFrames to a lazy DataFrame.

Each module also offers ``run_*`` entry points taking ``(spark, root)``,
where ``root`` is a warehouse folder holding ``<table>.parquet`` tables.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over tables registered by name.

    The statements live beside the jobs as ``<name>.sql`` and serve as
    independent tests of the DataFrame plans.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
