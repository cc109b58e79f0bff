"""Names, types and roles of the variables in the household microdata."""

# Key columns. A feed publishes one file per period.
PERIOD = ["year", "quarter"]
FILE_KEY = ["feed_id", *PERIOD]
LINE_KEY = [*FILE_KEY, "line_no"]
RECORD_KEY = [*FILE_KEY, "record_id"]
# Records ingested already typed have a respondent_id; those parsed from raw lines have a record_id.
PERSON_KEY = ["respondent_id", *RECORD_KEY]

WEIGHT_TYPE = "decimal(15,8)"

# Person-level columns and their types, in the order of the published record layout.
PERSON_TYPES = {
    "state": "int",
    "urban_rural": "int",
    "area_type": "int",
    "weight": WEIGHT_TYPE,
    "sex": "int",
    "age": "int",
    "race": "int",
    "in_school": "int",
    "firm_size": "int",
    "registered": "int",
    "temporary_job": "int",
    "tenure": "int",
    "household_role": "int",
    "household_size": "int",
    "education": "int",
    "employment": "int",
    "job_category": "int",
    "sector": "int",
    "occupation": "int",
    "contributes": "int",
    "income_usual": "bigint",
    "income_actual": "bigint",
    "weekly_hours": "int",
}
PERSON_VARIABLES = list(PERSON_TYPES)

# Survey weights for each replicate sample. Only raw records have these.
REPLICATE_WEIGHTS = [f"replicate_weight_{number:03}" for number in range(1, 201)]

NUMERIC_FEATURES = ["age", "household_size", "weekly_hours"]
CATEGORICAL_FEATURES = [
    "region",
    "urban_rural",
    "area_type",
    "sex",
    "race",
    "in_school",
    "household_role",
    "education",
    "sector",
    "occupation",
    "firm_size",
    "temporary_job",
    "tenure",
]
FEATURES = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]

INCOMES = ["income_usual", "income_actual"]
MEASURES = [*NUMERIC_FEATURES, *INCOMES, "weight"]
CODED_VARIABLES = [name for name in PERSON_VARIABLES if name not in MEASURES]

# Silver maps these variables to their codebook labels.
LABELLED_VARIABLES = ["sex", "race", "region", "education", "sector"]

# Non-response codes ("not declared"), which are not treated as categories.
SPECIAL_CODES = {"race": [9]}

TARGET = "informal"
PROXY_TARGET = "informal_proxy"
# The two targets are computed from these columns.
TARGET_INPUTS = ["employment", "job_category", "registered", "contributes"]

# Protected attributes used in fairness metrics, with their valid codes.
PROTECTED_CODES = {"sex": [1, 2], "race": [1, 2, 3, 4, 5]}
PROTECTED = list(PROTECTED_CODES)

# Periods to load when the caller does not specify any.
DEFAULT_YEARS = (2023, 2024, 2025)
DEFAULT_QUARTERS = (1, 2, 3, 4)
