"""DuckDB reference queries for the uncompressed CSV jobs. DuckDB cannot read the BZ2 archives."""

from pyspark.sql.types import StringType

from gatecast.flights.schema import RECORD_SCHEMA
from gatecast.queries.preparation_sql import clean_records_sql


def split_lines_sql(lines_table: str, null_marker: str = "NA") -> str:
    """Return SQL that selects ``file_name`` and the ``fields`` of each CSV line, skipping headers and blank lines."""
    return f"""
        SELECT file_name, [
            nullif(nullif(regexp_replace(field, '^"(.*)"$', '\\1'), ''), '{null_marker}')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
        ] AS fields
        FROM {lines_table} WHERE trim(line_text) != ''
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)"""


def parse_int_sql(field: str) -> str:
    """Return SQL that parses a field as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS INT) END"


TYPED_FIELDS = ", ".join(
    f"{f'fields[{i}]' if field.dataType == StringType() else parse_int_sql(f'fields[{i}]')} AS {field.name}"
    for i, field in enumerate(RECORD_SCHEMA, start=1)
)

READ_FLIGHT_CSV = f"SELECT {TYPED_FIELDS} FROM ({split_lines_sql('flight_lines')})"
STREAM_INGEST_FILES = clean_records_sql(f"({READ_FLIGHT_CSV})")
