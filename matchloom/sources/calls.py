"""Parser for the raw call log of off-site tournaments, which holds one JSON object per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from matchloom.functions.expressions import REQUEST_KEY

CALL_NAMES = (
    "register",
    "report",
    "delete_matches",
    "delete_players",
    "standings",
    "pairings",
    "count",
)

# Fields are read as variants so that type mismatches are detected rather than silently coerced.
_CALL_SCHEMA = "call variant, name variant, winner variant, loser variant, draw variant, seal variant"
_ENVELOPE_SCHEMA = f"items array<struct<{_CALL_SCHEMA}>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _type_mismatch_expr(field: str, expected_type: str) -> str:
    return f"schema_of_variant(fields.{field}) NOT IN ('VOID', '{expected_type}')"


_STATUS_EXPR = f"""
    CASE WHEN NOT is_one_object THEN 'MALFORMED'
         WHEN verb IS NULL OR verb NOT IN {CALL_NAMES} THEN 'UNKNOWN_CALL'
         WHEN verb = 'register' AND {_type_mismatch_expr("name", "STRING")} THEN 'BAD_FIELD'
         WHEN verb = 'report' AND ({_type_mismatch_expr("winner", "BIGINT")} OR {_type_mismatch_expr("loser", "BIGINT")}
                                   OR {_type_mismatch_expr("draw", "BOOLEAN")}) THEN 'BAD_FIELD'
         ELSE 'OK' END
"""


def parse_calls(call_log: DataFrame) -> DataFrame:
    """Deduplicate a call log and parse each call into a typed row with its ``status`` and original ``body``.

    Parsed columns are null unless the status is ``OK``. Other statuses are ``MALFORMED`` (not a single JSON object),
    ``UNKNOWN_CALL`` and ``BAD_FIELD`` (an argument of the wrong type). Must run with ``session.LENIENT_JSON`` set.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in an
    # array followed by a sentinel holding its hash, then check that the second item is that sentinel.
    envelope = expr(
        """concat('{"items":[', body, ',{"seal":', xxhash64(body), '}]}')"""
    )
    return (
        call_log.dropDuplicates(REQUEST_KEY)
        .withColumn(
            "parsed", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .selectExpr(
            *REQUEST_KEY,
            "body",
            "get(parsed.items, 0) AS fields",
            """parsed.damage IS NULL AND get(parsed.items, 0) IS NOT NULL
               AND try_cast(get(parsed.items, 1).seal AS bigint) <=> xxhash64(body) AS is_one_object""",
        )
        .selectExpr("*", "try_cast(fields.call AS string) AS verb")
        .selectExpr("*", f"{_STATUS_EXPR} AS status")
        .selectExpr("*", "if(status = 'OK', verb, NULL) AS call_name")
        .selectExpr(
            *REQUEST_KEY,
            "status",
            "call_name",
            "if(call_name = 'register', try_cast(fields.name AS string), NULL) AS name",
            "if(call_name = 'report', try_cast(fields.winner AS bigint), NULL) AS winner_id",
            "if(call_name = 'report', try_cast(fields.loser AS bigint), NULL) AS loser_id",
            "if(call_name = 'report', try_cast(fields.draw AS boolean), NULL) AS is_draw",
            "body",
        )
    )
