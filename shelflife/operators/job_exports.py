"""Parse, validate and deduplicate raw JSON job export lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflife.functions.names import JOB_KEY
from shelflife.sources.schemas import EXPORTED_JOB_SCHEMA

LOADED, REPEAT = "loaded", "repeat"
JOB_FIELDS = ["user_email", "job_type", "start_time", "query"]
QUARANTINE_COLUMNS = ["line_id", "file_name", "payload", "status"]

# ISO 8601 timestamp with a zone. Captures the local time and the offset's sign, hour and minute.
ZONED_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def _parse_utc_timestamp(text: Column) -> Column:
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, ZONED_TIMESTAMP_PATTERN, n) for n in range(1, 5)
    )
    offset_minutes = F.zeroifnull(hours.try_cast("int") * 60 + minutes.try_cast("int"))
    minutes_to_utc = F.when(sign == "-", offset_minutes).otherwise(-offset_minutes)
    return F.timestamp_add(
        "MINUTE", minutes_to_utc, local_time.try_cast("timestamp_ntz")
    )


def _is_single_json_object(payload: str) -> Column:
    """Check that the payload is exactly one JSON object; ``from_json`` ignores trailing content.

    Only a single complete value parses as a one-element array when wrapped in brackets, and as a
    two-element array when a second value is appended.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), payload, F.lit(suffix)))

    return (
        F.col(payload).rlike(r"\A\s*\{")
        & (wrapped_array_length("]") == 1)
        & (wrapped_array_length(",0]") == 2)
    )


def _quote_json_numbers(payload: str) -> Column:
    """Quote JSON numbers as strings, so that ``1.50`` is not parsed as ``1.5``."""
    number_pattern = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'
    has_number = F.col(payload).rlike(r'"\s*+:\s*+[\d-]')
    return F.when(
        has_number, F.regexp_replace(payload, number_pattern, '$1"$2"')
    ).otherwise(F.col(payload))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into job fields and a ``status``, which is null for valid lines.

    Invalid lines are marked ``malformed`` (not a single JSON object, or the references are not an
    array of objects), ``no_key`` or ``bad_time``. ``lines`` may be a streaming DataFrame.
    """
    schema = StructType(list(EXPORTED_JOB_SCHEMA)).add("unparsed", "string")
    decoded = F.array(
        F.from_json(_quote_json_numbers("payload"), schema, _STRICT_JSON_OPTIONS)
    )
    has_null_entry = F.exists(
        "referenced_tables", lambda table: table.isNull()
    ).eqNullSafe(True)
    is_well_formed = (
        _is_single_json_object("payload") & F.col("unparsed").isNull() & ~has_null_entry
    )
    start_time = _parse_utc_timestamp(F.col("start_time"))
    status = (
        F.when(~is_well_formed.eqNullSafe(True), "malformed")
        .when(
            F.expr("ifnull(job_id, '') = '' OR ifnull(job_project, '') = ''"), "no_key"
        )
        .when(F.col("start_time").isNotNull() & start_time.isNull(), "bad_time")
    )
    # Use a generator so the JSON is parsed once, rather than again for each filter on its fields.
    parsed_lines = lines.select("*", F.inline(decoded))
    return parsed_lines.withColumns({"status": status, "start_time": start_time}).drop(
        "unparsed"
    )


def deduplicate_jobs(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by job key, keeping the line with the smallest ``line_id``."""
    first_record = F.min_by(
        F.struct("line_id", *JOB_FIELDS, "referenced_tables"), "line_id"
    ).alias("job")
    return (
        parsed_lines.filter("status IS NULL")
        .groupBy(JOB_KEY)
        .agg(first_record)
        .select(*JOB_KEY, "job.*")
    )


def get_rejected_lines(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the lines not loaded into ``jobs`` with their ``status``; valid ones are duplicates."""
    rejected_lines = parse_lines(lines.join(jobs, "line_id", "anti"))
    return rejected_lines.fillna(REPEAT, ["status"]).select(QUARANTINE_COLUMNS)


def reference_count() -> Column:
    """Return the length of a job's ``referenced_tables``, or 0 if it is null."""
    return F.zeroifnull(F.array_size("referenced_tables")).alias("reference_count")


def get_line_outcomes(jobs: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the ``status`` of every line, with the job fields for lines that were loaded."""
    status = F.lit(LOADED).alias("status")
    loaded_lines = jobs.select(
        "line_id", status, *JOB_KEY, *JOB_FIELDS, reference_count()
    )
    return loaded_lines.unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )
