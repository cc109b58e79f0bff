"""Plain Python reference implementations for expected results that cannot be expressed in SQL."""

import hashlib
import io
import json
import re
import zipfile
from collections import defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from labourlake.variables import FEATURES


def table(lake: str, name: str) -> list[dict]:
    return pq.read_table(f"{lake}/{name}.parquet").to_pylist()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def get_file_key(row: dict) -> tuple[int, int, int]:
    return row["feed_id"], row["year"], row["quarter"]


def split_lines(text: bytes) -> list[bytes]:
    return [line.removesuffix(b"\n") for line in io.BytesIO(text)]


def archives(lake: str) -> list[dict]:
    """Return each archive with its `file` key (if the name parses) and either its extracted `text` or an `error`."""
    rows = table(lake, "release_archives")
    for row in rows:
        parsed = re.fullmatch(
            r"MICRO_0([1-4])([0-9]{4})(_[0-9]+)?\.zip", row["file_name"]
        )
        row |= {
            "file": parsed and (row["feed_id"], int(parsed[2]), int(parsed[1])),
            "text": None,
            "error": None,
        }
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(row["content"]))
            match [
                member
                for member in zip_file.namelist()
                if re.search(r"(?i)\.txt\Z", member)
            ]:
                case []:
                    row["error"] = "no_text"
                case [text_member]:
                    row["text"] = zip_file.read(text_member)
                case _:
                    row["error"] = "many_texts"
        except zipfile.BadZipFile:
            row["error"] = "unreadable"
    return rows


def releases(lake: str) -> dict[tuple, list[dict]]:
    """Group valid archives by file key, ordered from oldest to newest."""
    archives_by_file = defaultdict(list)
    for row in sorted(archives(lake), key=lambda row: (row["fetched_at"], row["url"])):
        if row["file"] and not row["error"]:
            archives_by_file[row["file"]].append(row)
    return dict(archives_by_file)


def bronze(lake: str) -> dict[tuple, list[bytes]]:
    """Return each file's Bronze lines, deduplicated and sorted by line number."""
    lines_by_file = defaultdict(dict)
    for row in table(lake, "bronze_lines"):
        lines_by_file[get_file_key(row)][row["line_no"]] = row["raw"]
    return {
        file: [lines[line_no] for line_no in sorted(lines)]
        for file, lines in lines_by_file.items()
    }


def get_manifest_checksums(lake: str) -> dict[tuple, str]:
    checksums = {}
    for row in table(lake, "manifests"):
        try:
            checksums[get_file_key(row)] = json.loads(row["body"] or "").get("sha256")
        except json.JSONDecodeError:
            continue
    return {
        file: checksum
        for file, checksum in checksums.items()
        if isinstance(checksum, str)
    }


def compute_expected_ingestion(
    lake: str,
) -> tuple[list[tuple], dict[tuple, list[bytes]]]:
    """Return the expected load report and Bronze lines per file after ingesting the default periods."""
    pages = {
        (row["feed_id"], row["folder"]): row for row in table(lake, "listing_pages")
    }
    text_by_url = {row["url"]: row["text"] for row in archives(lake)}
    lines_by_file = bronze(lake)
    checksums = get_manifest_checksums(lake)
    report = []
    for file in product(
        {feed_id for feed_id, _ in pages}, (2023, 2024, 2025), (1, 2, 3, 4)
    ):
        feed_id, year, quarter = file
        page = pages.get((feed_id, str(year)), {"html": None})
        names = re.findall(
            rf'href="(MICRO_0{quarter}{year}(?:_[0-9]+)?\.zip)"', page["html"] or ""
        ) or [None]
        text = names[0] and text_by_url.get(page["url"] + names[0])
        outcome = ("error", None, None)
        if text is not None:
            lines_by_file[file] = split_lines(text)
            status = {None: "new", sha256(text): "unchanged"}.get(
                checksums.get(file), "replaced"
            )
            outcome = (status, len(lines_by_file[file]), sha256(text))
        report.append((*file, names[0], *outcome, len(lines_by_file.get(file, []))))
    return report, lines_by_file


def is_informal(category, registered) -> bool:
    return category in (2, 4, 6, 10) or (category in (8, 9) and registered != 1)


class RawWorkerParser:
    """Parse a file's fixed-width lines into a (weight, informal) pair for each worker."""

    def __init__(self, lake: str):
        self.layouts = defaultdict(dict)
        for row in table(lake, "record_layouts"):
            start = row["start_pos"] - 1
            self.layouts[row["year"], row["quarter"]][row["variable"]] = slice(
                start, start + row["width"]
            )

    def __call__(self, file: tuple, lines: list[bytes]) -> list[tuple[Decimal, bool]]:
        layout = self.layouts[file[1:]]
        record_length = max((span.stop for span in layout.values()), default=None)
        parsed_workers = []
        for line in {
            line for line in lines if len(line.removesuffix(b"\r")) == record_length
        }:
            fields = {name: line[span].strip(b" ") for name, span in layout.items()}
            employment, category, registered = (
                int(fields[name]) if fields[name].isdigit() else None
                for name in ("employment", "job_category", "registered")
            )
            if employment == 1 and category in range(1, 11):
                weight_match = re.fullmatch(
                    rb"0*[0-9]{1,7}(\.[0-9]{1,8})?", fields["weight"]
                )
                parsed_workers.append(
                    (
                        Decimal(fields["weight"].decode() if weight_match else 0),
                        is_informal(category, registered),
                    )
                )
        return parsed_workers


def workers(lake: str) -> pd.DataFrame:
    """Return workers from the respondents table, indexed by ID, with variables cast to double and nulls as NaN."""
    respondents_df = pd.read_parquet(f"{lake}/respondents.parquet").set_index(
        "respondent_id"
    )
    respondents_df = respondents_df.drop(columns=["source_file", "loaded_at"]).astype(
        float
    )
    workers_df = respondents_df[
        (respondents_df.employment == 1) & respondents_df.job_category.between(1, 10)
    ]
    return workers_df.assign(
        race=workers_df.race.where(workers_df.race != 9),
        region=np.trunc(workers_df.state / 10),
        informal=[
            int(is_informal(*job))
            for job in zip(workers_df.job_category, workers_df.registered)
        ],
    )


def compute_logistic_margin(lake: str, df: pd.DataFrame) -> np.ndarray:
    margin = np.zeros(len(df))
    for term in table(lake, "logistic_terms"):
        if term["variable"] == "intercept":
            margin += term["coefficient"]
        elif term["variable"] in FEATURES:
            values = df[term["variable"]].to_numpy()
            margin += term["coefficient"] * (
                np.nan_to_num(values)
                if term["code"] is None
                else values == term["code"]
            )
    return margin


def compute_boosted_margin(leaves: list[dict], df: pd.DataFrame) -> np.ndarray:
    margin = np.zeros(len(df))
    for leaf in leaves:
        leaf_mask = np.ones(len(df), bool)
        for condition in leaf["conditions"]:
            values = (
                df[condition["variable"]].to_numpy()
                if condition["variable"] in FEATURES
                else np.nan
            )
            meets_lower_bound = condition["low"] is None or values >= condition["low"]
            meets_upper_bound = condition["high"] is None or values <= condition["high"]
            leaf_mask &= np.where(
                np.isnan(values),
                condition["takes_null"],
                meets_lower_bound & meets_upper_bound,
            )
        margin += leaf["leaf_value"] * leaf_mask
    return margin


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def build_design_matrix(
    train_df: pd.DataFrame, df: pd.DataFrame, numeric: list[str], categorical: list[str]
) -> pd.DataFrame:
    """Build the logistic regression design matrix for `df`, with (variable, code) columns and the intercept last."""
    features = {}
    for name in categorical:
        for code in train_df[name].dropna().unique():
            features[name, str(int(code))] = df[name] == code
        if train_df[name].hasnans:
            features[name, "None"] = df[name].isna()
    for name in numeric:
        features[name, "None"] = df[name].fillna(train_df[name].mean())
    return pd.DataFrame({**features, ("intercept", "None"): 1}).astype(float)


def fit_reference_coefficients(
    features: pd.DataFrame, labels: pd.Series, c: float = 1.0, weights=1.0
) -> pd.Series:
    """Fit logistic regression coefficients by minimising the L2-regularised log loss with Newton's method."""
    x, y = features.to_numpy(), labels.to_numpy()
    penalty = np.diag([1 / c] * (x.shape[1] - 1) + [0])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ beta)
        beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
    return pd.Series(beta, features.columns)


def auc(labels, scores) -> float:
    positive = np.asarray(scores)[np.asarray(labels) == 1]
    negative = np.asarray(scores)[np.asarray(labels) == 0]
    return float((np.sign(positive[:, None] - negative) + 1).mean() / 2)
