"""Business rules for identifying workers and classifying their jobs as formal or informal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from labourlake.variables import SPECIAL_CODES

# Survey codes for yes/no questions and employment status.
YES, NO = 1, 2
EMPLOYED = 1

# Survey codes for job categories.
FORMAL_CATEGORIES = (
    1,
    3,
    5,
    7,
)  # registered employees, military and statutory civil servants
INFORMAL_CATEGORIES = (2, 4, 6, 10)  # unregistered employees and unpaid family workers
OWN_BUSINESS_CATEGORIES = (8, 9)  # employers and the self-employed
JOB_CATEGORIES = FORMAL_CATEGORIES + INFORMAL_CATEGORIES + OWN_BUSINESS_CATEGORIES

EXCLUSION_REASONS = ("not_employed", "bad_category")


def _build_in_predicate(column: str, codes: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(f'{code:d}' for code in sorted(codes))})"


def is_worker() -> Column:
    """Return true for employed respondents with a valid job category, and false or null otherwise."""
    return expr(
        f"employment = {EMPLOYED} AND {_build_in_predicate('job_category', JOB_CATEGORIES)}"
    )


def exclusion_reason() -> Column:
    """Return the first of EXCLUSION_REASONS that applies to a respondent, or null for workers."""
    not_employed, bad_category = EXCLUSION_REASONS
    return (
        when(is_worker(), None)
        .when(col("employment") == EMPLOYED, bad_category)
        .otherwise(not_employed)
    )


def informal() -> Column:
    """Return 1 for an informal job, 0 for a formal one, and null if the job category is missing or invalid.

    Employers and the self-employed are formal only if their business is known to be registered.
    """
    return expr(f"""CASE
            WHEN {_build_in_predicate("job_category", FORMAL_CATEGORIES)} THEN 0
            WHEN {_build_in_predicate("job_category", INFORMAL_CATEGORIES)} THEN 1
            WHEN {_build_in_predicate("job_category", OWN_BUSINESS_CATEGORIES)} THEN IF(registered = {YES}, 0, 1)
        END""")


def informal_proxy() -> Column:
    """Return the proxy target: 1 for respondents who do not pay social security, 0 for those who do."""
    return expr(f"CASE contributes WHEN {NO} THEN 1 WHEN {YES} THEN 0 END")


def region() -> Column:
    """Derive the region code from the tens digit of the state code."""
    return expr("CAST(state DIV 10 AS INT)")


def nullify_special_codes(
    special_codes: Mapping[str, Sequence[int]] = SPECIAL_CODES,
) -> dict[str, Column]:
    """Return `withColumns` expressions that replace each variable's "not declared" codes with null."""
    return {
        name: expr(f"IF({_build_in_predicate(name, codes)}, NULL, {name})")
        for name, codes in special_codes.items()
    }
