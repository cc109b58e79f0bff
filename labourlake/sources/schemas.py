"""Schemas of the tables in a lake."""

from labourlake.variables import (
    FEATURES,
    INCOMES,
    LABELLED_VARIABLES,
    PERSON_TYPES,
    WEIGHT_TYPE,
)

PERIOD = {"year": "int", "quarter": "int"}
FILE = {"feed_id": "bigint", **PERIOD}

# Source tables, delivered by the publisher and the download step.
LISTING_PAGES = {
    "url": "string",
    "feed_id": "bigint",
    "folder": "string",
    "html": "string",
}
ARCHIVES = {
    "url": "string",
    "feed_id": "bigint",
    "file_name": "string",
    "fetched_at": "timestamp",
    "content": "binary",
    # File URI, for archives too large to store inline in `content`.
    "location": "string",
}
LAYOUTS = {
    **PERIOD,
    "variable": "string",
    "source_code": "string",
    "start_pos": "int",
    "width": "int",
}
CODEBOOK = {"variable": "string", "code": "int", "label": "string"}
RESPONDENTS = {
    "respondent_id": "bigint",
    **FILE,
    **PERSON_TYPES,
    "source_file": "string",
    "loaded_at": "timestamp",
}

# Bronze, Silver and Gold layers.
BRONZE = {
    **FILE,
    "line_no": "bigint",
    "source_file": "string",
    "raw": "binary",
    "loaded_at": "timestamp",
}
MANIFESTS = {**FILE, "body": "string"}
QUARANTINE = {
    **FILE,
    "line_no": "bigint",
    "source_file": "string",
    "reason": "string",
    "raw": "binary",
}
SILVER = {
    **FILE,
    "record_id": "string",
    "line_no": "bigint",
    "source_file": "string",
    **PERSON_TYPES,
    "region": "int",
    **{f"{name}_label": "string" for name in LABELLED_VARIABLES},
}
GOLD = {
    "respondent_id": "bigint",
    **FILE,
    "record_id": "string",
    "source_file": "string",
    "state": "int",
    **dict.fromkeys(FEATURES, "int"),
    "weight": WEIGHT_TYPE,
    **dict.fromkeys(INCOMES, "bigint"),
    "job_category": "int",
    "registered": "int",
    "informal": "int",
    "informal_proxy": "int",
}

# Job logs and audit tables. Older logs lack the trailing columns, which are read as null.
# A run belongs to one feed. A launch is one job invocation and creates a run for each feed it processes.
RUN_LOG = {
    "run_id": "bigint",
    "feed_id": "bigint",
    "stage": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "succeeded": "boolean",
    "message": "string",
    "seconds": "double",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "launch_id": "bigint",
}
LOAD_LOG = {
    "run_id": "bigint",
    **PERIOD,
    "status": "string",
    "line_count": "bigint",
    "seconds": "double",
    "feed_id": "bigint",
    "error": "string",
    "launch_id": "bigint",
}
QUALITY_AUDIT = {
    "launch_id": "bigint",
    **PERIOD,
    "stage": "string",
    "rule": "string",
    "variable": "string",
    "n": "bigint",
}
ROW_COUNTS = {
    "layer": "string",
    "logged_at": "timestamp",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "dropped": "map<string,bigint>",
}

# Models from earlier studies and their predictions.
MODEL_SCORES = {
    "respondent_id": "bigint",
    "model": "string",
    "score": "double",
    "scored_at": "timestamp",
}
LOGISTIC_TERMS = {
    "term_id": "bigint",
    "variable": "string",
    "code": "int",
    "coefficient": "double",
}
BOOSTED_LEAVES = {
    "leaf_id": "bigint",
    "tree_no": "int",
    "conditions": "array<struct<variable:string,low:int,high:int,takes_null:boolean>>",
    "leaf_value": "double",
}
