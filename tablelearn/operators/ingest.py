"""Parsing line tables into typed tables, with a quarantine for rejected lines.

Each ``parse_*`` function is a narrow projection: it adds the typed columns and a ``reason``
column (null when the line is accepted) to a table of lines. ``distinct_lines`` removes repeated
deliveries of the same (file, line_no) first; it is the only shuffle of an ingest job and is keyed
on a near-unique key, so one hot file or source cannot skew it. ``split_parsed`` then divides the
parsed rows into the typed table and the quarantine (file, line_no, value, reason).

The accepted-line rules are those of the original text formats: a line is split on a literal
separator with trailing empty pieces dropped and inner empty pieces kept; integers are plain digits
within 32 bits; decimal numbers may not be NaN or Infinity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.parsing import (
    DECIMAL,
    all_decimal,
    all_finite,
    first_reason,
    is_decimal,
    is_finite,
    split_keep_inner,
    stage,
    to_double,
    to_doubles,
    to_int32,
    trim_spaces,
    trim_ws,
)

LIBSVM_WIDTH = 780
COUNT_VECTOR_WIDTH = 3
REGRESSION_WIDTH = 8
POINT_WIDTH = 3

# Models a probe request may name, with the vector width each model scores.
PROBE_MODEL_WIDTHS = {"naive_bayes": 3, "kmeans": 3, "linear": 8, "ridge": 8, "lasso": 8}


@dataclass
class Parsed:
    """Result of an ingest: the typed rows and the quarantined rows (with their reason)."""

    accepted: DataFrame
    rejected: DataFrame
    parsed: DataFrame | None = None


def distinct_lines(lines: DataFrame, key: tuple[str, ...] = ("file", "line_no"), prefer: list[Column] | None = None) -> DataFrame:
    """One row per key. Copies of a line are identical, so any copy may be kept; when ``prefer``
    is given, the row with the smallest ``prefer`` values is kept so the choice is deterministic
    even if copies differ."""
    if prefer is None:
        return lines.dropDuplicates(list(key))
    others = [c for c in lines.columns if c not in key]
    order = F.struct(*[p.alias(f"_o{i}") for i, p in enumerate(prefer)], *[F.col(c) for c in others])
    best = lines.groupBy(*key).agg(F.min(order).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*lines.columns)


def parsed_before_filters(parsed: DataFrame) -> DataFrame:
    """The same rows, as the output of a generator. Spark would move a filter on ``reason`` below the staged columns
    otherwise, and parse each line once for every check and again for the typed columns."""
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def split_parsed(parsed: DataFrame, typed_cols: list[str]) -> Parsed:
    rows = parsed_before_filters(parsed)
    accepted = rows.where(F.col("reason").isNull()).select(*typed_cols)
    rejected = rows.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")
    return Parsed(accepted, rejected, parsed)


def _piece(arr: Column, i: int) -> Column:
    return F.get(arr, i)


# -- ratings: "user item rating" ------------------------------------------------------------------

RATING_COLUMNS = ["user_id", "item_id", "rating", "file", "line_no"]


def _typed_rating_fields(pieces: DataFrame) -> DataFrame:
    """user_id, item_id, rating and their checks from the split pieces ``_p``."""
    p = F.col("_p")
    return stage(
        pieces,
        user_id=to_int32(_piece(p, 0)),
        item_id=to_int32(_piece(p, 1)),
        rating=to_double(_piece(p, 2)),
        _n=F.size(p),
        _rating_ok=is_decimal(_piece(p, 2), allow_ws=True),
    )


def _rating_reason(count_ok: Column, count_reason: str) -> Column:
    return first_reason(
        (F.col("value") != "", "empty line"),
        (count_ok, count_reason),
        (F.col("user_id").isNotNull(), "user id is not a 32-bit integer"),
        (F.col("item_id").isNotNull(), "item id is not a 32-bit integer"),
        (F.col("_rating_ok"), "rating is not a number"),
        (is_finite("rating"), "rating is not finite"),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """``user item rating`` on single spaces; ids are 32-bit integers, the rating any decimal."""
    typed = _typed_rating_fields(stage(lines, _p=split_keep_inner("value", " ")))
    reason = _rating_reason(F.col("_n") == 3, "expected 3 space-separated fields")
    return typed.select(*lines.columns, "user_id", "item_id", "rating", reason.alias("reason"))


def ingest_ratings(lines: DataFrame) -> Parsed:
    return split_parsed(parse_ratings(distinct_lines(lines)), RATING_COLUMNS)


def valid_ratings(lines: DataFrame) -> DataFrame:
    """The accepted rows of ``ingest_ratings``, for jobs that don't need the rejected ones. Lines are parsed before copies
    are dropped, as numbers can be grouped by hashing, while texts beside the key would have to be sorted."""
    parsed = parsed_before_filters(parse_ratings(lines)).withColumn("_valid", F.col("reason").isNull())
    return parsed.select(*RATING_COLUMNS, "_valid").dropDuplicates(["file", "line_no"]).where("_valid").drop("_valid")


# -- second export: "user::item::rating::epoch" ---------------------------------------------------

COLON_RATING_COLUMNS = ["user_id", "item_id", "rating", "received_at", "file", "line_no"]


def colon_pieces(value: str | Column = "value") -> Column:
    return split_keep_inner(value, "::")


def colon_event_seconds(value: str | Column = "value") -> Column:
    """Event time of a second-export line: its fourth piece when that is a plain integer."""
    p = _piece(colon_pieces(value), 3)
    return F.when(p.rlike(r"^[+-]?[0-9]+\z"), p.try_cast("long"))


def parse_colon_ratings(lines: DataFrame) -> DataFrame:
    """``user::item::rating[::more]``; at least three pieces, pieces after the third ignored."""
    typed = _typed_rating_fields(stage(lines, _p=colon_pieces("value")))
    reason = _rating_reason(F.col("_n") >= 3, "expected at least 3 '::'-separated fields")
    return typed.select(*lines.columns, "user_id", "item_id", "rating", reason.alias("reason"))


def distinct_colon_ratings(parsed: DataFrame) -> DataFrame:
    """One row for each (file, line_no) of parsed second-export lines, whose copies may differ: one
    that parses if there is any, then the earliest known arrival."""
    return distinct_lines(parsed, prefer=[F.col("reason").isNotNull(), F.col("received_at").isNull(), F.col("received_at")])


def ingest_colon_ratings(lines: DataFrame) -> Parsed:
    return split_parsed(distinct_colon_ratings(parse_colon_ratings(lines)), COLON_RATING_COLUMNS)


def parse_distinct(lines: DataFrame, table: str) -> DataFrame:
    """Parsed lines of a table by name, each (file, line_no) once."""
    if table == "colon_rating_lines":
        return distinct_colon_ratings(parse_colon_ratings(lines))
    return parsed_before_filters(PARSERS[table](distinct_lines(lines)))


# -- labeled vectors: "label,v1 v2 ..." ------------------------------------------------------------

LABELED_COLUMNS = ["label", "features", "file", "line_no"]


def _parse_labeled(lines: DataFrame, width: int, non_negative: bool) -> DataFrame:
    fields = stage(lines, _f=split_keep_inner("value", ","))
    f = F.col("_f")
    pieces = stage(fields, _nf=F.size(f), _lp=_piece(f, 0), _v=split_keep_inner(trim_spaces(_piece(f, 1)), " "))
    typed = stage(
        pieces,
        label=to_double("_lp"),
        features=to_doubles("_v"),
        _label_ok=is_decimal("_lp", allow_ws=True),
        _vec_ok=all_decimal("_v", allow_ws=True),
        _nv=F.size("_v"),
    )
    checks = [
        (F.col("value") != "", "empty line"),
        (F.col("_nf") >= 2, "expected 'label,features'"),
        (F.col("_label_ok"), "label is not a number"),
        (is_finite("label"), "label is not finite"),
        (F.col("_vec_ok"), "feature is not a number"),
        (F.col("_nv") == width, f"expected {width} features"),
        (all_finite("features"), "feature is not finite"),
    ]
    if non_negative:
        checks.append((F.forall("features", lambda v: v >= 0), "negative feature"))
    return typed.select(*lines.columns, "label", "features", first_reason(*checks).alias("reason"))


def parse_count_vectors(lines: DataFrame) -> DataFrame:
    """``label,c1 c2 c3``: three finite non-negative counts for the multinomial classifier."""
    return _parse_labeled(lines, COUNT_VECTOR_WIDTH, non_negative=True)


def parse_regression_points(lines: DataFrame) -> DataFrame:
    """``label,f1 .. f8``: eight finite features for the gradient-descent regressions."""
    return _parse_labeled(lines, REGRESSION_WIDTH, non_negative=False)


def ingest_count_vectors(lines: DataFrame) -> Parsed:
    return split_parsed(parse_count_vectors(distinct_lines(lines)), LABELED_COLUMNS)


def ingest_regression_points(lines: DataFrame) -> Parsed:
    return split_parsed(parse_regression_points(distinct_lines(lines)), LABELED_COLUMNS)


# -- sparse vectors: "label index:value ..." -------------------------------------------------------

LIBSVM_COLUMNS = ["label", "indices", "values", "file", "line_no"]


def libsvm_skipped(value: str | Column = "value") -> Column:
    """Blank lines and '#' comments are not data: skipped, neither rows nor rejects."""
    t = trim_ws(value)
    return (t == "") | t.startswith("#")


def parse_libsvm(lines: DataFrame, width: int = LIBSVM_WIDTH) -> DataFrame:
    """``label i:v ...`` with 1-based strictly ascending indices up to ``width``.

    Output indices are 0-based. Skipped lines get the reason ``skipped``.
    """
    trimmed = stage(lines, _t=trim_ws("value"))
    split = stage(trimmed, _s=F.split(F.col("_t"), " +", -1))
    s = F.col("_s")
    pieces = stage(split, _lp=_piece(s, 0), _pairs=F.slice(s, 2, F.greatest(F.size(s) - 1, F.lit(0))))
    pairs = F.col("_pairs")
    fields = stage(
        pieces,
        _pair_ok=F.forall(pairs, lambda p: p.rlike(rf"^[0-9]+:{DECIMAL}\z")),
        _raw_idx=F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int")),
        values=F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double")),
        label=to_double("_lp"),
        _label_ok=is_decimal("_lp"),
    )
    raw_idx = F.col("_raw_idx")
    n = F.size(raw_idx)
    ascending = F.forall(
        F.zip_with(
            F.slice(raw_idx, 2, F.greatest(n - 1, F.lit(0))),
            F.slice(raw_idx, 1, F.greatest(n - 1, F.lit(0))),
            lambda later, earlier: later > earlier,
        ),
        lambda ok: ok,
    )
    t = F.col("_t")
    reason = first_reason(
        (~((t == "") | t.startswith("#")), "skipped"),
        (F.col("_label_ok"), "label is not a number"),
        (is_finite("label"), "label is not finite"),
        (F.col("_pair_ok"), "pair is not 'index:value'"),
        (F.forall(raw_idx, lambda i: i.isNotNull() & (i >= 1) & (i <= width)), f"index outside 1..{width}"),
        (ascending, "indices not strictly ascending"),
        (all_finite("values"), "value is not finite"),
    )
    return fields.select(
        *lines.columns,
        "label",
        F.transform(raw_idx, lambda i: i - 1).alias("indices"),
        "values",
        reason.alias("reason"),
    )


def ingest_libsvm(lines: DataFrame, width: int = LIBSVM_WIDTH) -> Parsed:
    parsed = parse_libsvm(distinct_lines(lines), width).where(F.coalesce(F.col("reason"), F.lit("")) != "skipped")
    return split_parsed(parsed, LIBSVM_COLUMNS)


# -- qualitative assessments: seven comma-separated codes -----------------------------------------

QUALITATIVE_FACTORS = [
    "industrial_risk",
    "management_risk",
    "financial_flexibility",
    "credibility",
    "competitiveness",
    "operating_risk",
]
QUALITATIVE_COLUMNS = QUALITATIVE_FACTORS + ["outcome", "file", "line_no"]


def parse_qualitative(lines: DataFrame) -> DataFrame:
    """Seven comma-separated codes kept verbatim (no trimming, no case change)."""
    split = stage(lines, _p=split_keep_inner("value", ","))
    p = F.col("_p")
    codes = [_piece(p, i).alias(name) for i, name in enumerate(QUALITATIVE_FACTORS + ["outcome"])]
    reason = first_reason(
        (F.col("value") != "", "empty line"),
        (F.size(p) >= 7, "expected 7 comma-separated codes"),
    )
    return split.select(*lines.columns, *codes, reason.alias("reason"))


def ingest_qualitative(lines: DataFrame) -> Parsed:
    return split_parsed(parse_qualitative(distinct_lines(lines)), QUALITATIVE_COLUMNS)


# -- 3-D points: "x y z" ---------------------------------------------------------------------------

POINT_COLUMNS = ["features", "file", "line_no"]


def parse_points(lines: DataFrame, width: int = POINT_WIDTH) -> DataFrame:
    split = stage(lines, _p=split_keep_inner("value", " "))
    p = F.col("_p")
    typed = stage(split, features=to_doubles(p), _ok=all_decimal(p, allow_ws=True), _n=F.size(p))
    reason = first_reason(
        (F.col("value") != "", "empty line"),
        (F.col("_ok"), "coordinate is not a number"),
        (F.col("_n") == width, f"expected {width} coordinates"),
        (all_finite("features"), "coordinate is not finite"),
    )
    return typed.select(*lines.columns, "features", reason.alias("reason"))


def ingest_points(lines: DataFrame) -> Parsed:
    return split_parsed(parse_points(distinct_lines(lines)), POINT_COLUMNS)


# -- baskets: space-separated item names -----------------------------------------------------------

BASKET_COLUMNS = ["items", "n_items", "file", "line_no"]


def basket_items(value: str | Column = "value") -> Column:
    """Distinct non-empty items of a basket line, sorted by code point; exact string matching."""
    v = F.col(value) if isinstance(value, str) else value
    return F.array_sort(F.array_distinct(F.filter(F.split(v, " ", -1), lambda x: x != "")))


def parse_baskets(lines: DataFrame) -> DataFrame:
    items = basket_items("value")
    return lines.select(
        "*",
        items.alias("items"),
        F.size(items).cast("int").alias("n_items"),
        F.lit(None).cast("string").alias("reason"),
    )


def ingest_baskets(lines: DataFrame) -> DataFrame:
    """Every basket line is accepted; an empty line is an empty basket."""
    return parse_baskets(distinct_lines(lines)).select(*BASKET_COLUMNS)


# -- probe requests: model name and "v1, v2, ..." -------------------------------------------------

PROBE_COLUMNS = ["request_id", "model", "features", "requested_at"]


def probe_width(model: str | Column = "model") -> Column:
    m = F.col(model) if isinstance(model, str) else model
    expr = None
    for name, width in PROBE_MODEL_WIDTHS.items():
        expr = F.when(m == name, F.lit(width)) if expr is None else expr.when(m == name, F.lit(width))
    return expr


def parse_probes(requests: DataFrame) -> DataFrame:
    split = stage(requests, _p=split_keep_inner("value", ","), _w=probe_width("model"))
    p = F.col("_p")
    typed = stage(split, features=to_doubles(p), _ok=all_decimal(p, allow_ws=True), _n=F.size(p))
    reason = first_reason(
        (F.col("model").isNotNull(), "missing model"),
        (F.col("_w").isNotNull(), "unknown model"),
        (F.col("value").isNotNull() & (F.col("value") != ""), "empty value"),
        (F.col("_ok"), "value is not a number"),
        (F.col("_n") == F.col("_w"), "wrong number of values for the model"),
        (all_finite("features"), "value is not finite"),
    )
    return typed.select(*requests.columns, "features", reason.alias("reason"))


def ingest_probes(requests: DataFrame) -> Parsed:
    """Requests have unique ids, so no de-duplication shuffle is needed."""
    parsed = parse_probes(requests)
    accepted = parsed.where(F.col("reason").isNull()).select(*PROBE_COLUMNS)
    rejected = parsed.where(F.col("reason").isNotNull()).select("request_id", "model", "value", "reason")
    return Parsed(accepted, rejected, parsed)


# Parser of each line table, as used by the quality profile.
PARSERS = {
    "rating_lines": parse_ratings,
    "colon_rating_lines": parse_colon_ratings,
    "count_vector_lines": parse_count_vectors,
    "regression_lines": parse_regression_points,
    "libsvm_lines": parse_libsvm,
    "qualitative_lines": parse_qualitative,
    "point_lines": parse_points,
    "basket_lines": parse_baskets,
}
