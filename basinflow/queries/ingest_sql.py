"""DuckDB SQL equivalent of the station list query. SQL cannot decode the other file formats."""

from basinflow.queries.common_sql import LISTED_IDS

SCAN_ID_LIST = (
    f"WITH {LISTED_IDS} SELECT *, count(*) AS n_lines FROM listed_ids GROUP BY ALL"
)
