"""Tables that hold configuration, such as tags, grants and rules."""

from pyspark.sql import DataFrame, Row

MAX_CONFIG_ROWS = 10_000


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a table's distinct rows, raising ``ValueError`` if they exceed ``MAX_CONFIG_ROWS``."""
    rows = config_df.coalesce(1).distinct().take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"a table of {config_df.columns} may have at most {MAX_CONFIG_ROWS} rows"
        )
    return rows
