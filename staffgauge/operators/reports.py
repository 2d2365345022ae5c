"""Summary, pagination, search and ranking queries over the gap rows and the analysis table."""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from staffgauge.domain import (
    ALL_PROFESSIONS,
    DEFICIT,
    DISTRICT_KEYS,
    NAME_COLUMNS,
    PROFESSIONS,
    STATUSES,
    SURPLUS,
    validate_range,
    validate_choices,
)
from staffgauge.functions import ratings
from staffgauge.functions.expressions import (
    literal,
    aliased_columns,
    is_in,
    position_in,
    record,
    map_labels,
    with_columns,
)
from staffgauge.operators.gaps import GAP_FIELDS, SIZE_COLUMNS, unpivot_professions
from staffgauge.operators.ranking import add_row_numbers, paginate, top_n_per_group

MAX_PAGE_ROWS = 1000
MAX_TOP_ROWS = 50
MIN_PATTERN_LENGTH = 2
SEARCH_HITS = 20


def summarize_statuses(gaps: DataFrame) -> DataFrame:
    """Count districts by status per profession and for ``all``, with percentages to one decimal."""
    counts = gaps.rollup("profession").agg(
        *aliased_columns(total="count(*)", **ratings.status_counts())
    )
    # Scale to tenths of a percent before dividing, so floating-point error can't shift rounding ties.
    pct_exprs = {
        f"{name}_pct": f"rint(1000D * {name} / total) / 10" for name in STATUSES
    }
    return with_columns(counts, profession="nvl(profession, 'all')").select(
        "*", *aliased_columns(**pct_exprs)
    )


def paginate_districts(
    analysis: DataFrame,
    profession: str | None,
    status: str | None,
    limit: int,
    offset: int,
) -> DataFrame:
    """Return a page of districts in key order.

    Rows are filtered only if both a known profession and a status are given.
    """
    validate_range("limit", limit, 1, MAX_PAGE_ROWS)
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}")
    if profession in PROFESSIONS and status:
        analysis = analysis.filter(f"{profession}_status = {literal(status)}")
    return paginate(analysis, DISTRICT_KEYS, limit, offset, total="total_count")


def find_district(districts: DataFrame, province: str, district: str) -> DataFrame:
    """Look up a row by province and district name, ignoring case. Ties go to the smallest keys."""
    conditions = (
        f"lower({c}) = lower({literal(name)})"
        for c, name in zip(NAME_COLUMNS, (province, district))
    )
    return districts.filter(" AND ".join(conditions)).orderBy(DISTRICT_KEYS).limit(1)


def explain_statuses(analysis: DataFrame) -> DataFrame:
    """Return one row per district and profession, with a description of its status."""
    description = ratings.status_description("status")
    return with_columns(unpivot_professions(analysis), status_description=description)


def search_districts(
    analysis: DataFrame, pattern: str, as_literal: bool = False
) -> DataFrame:
    """Return the first page of districts whose province or district name contains a regex match.

    Matching is case-insensitive and treats the dotted and dotless i as equal. With ``as_literal``
    the pattern is matched as a plain substring.
    """
    if len(pattern) < MIN_PATTERN_LENGTH:
        raise ValueError(
            f"A search pattern needs at least {MIN_PATTERN_LENGTH} characters"
        )
    escaped = "".join(f"\\x{{{ord(char):x}}}" for char in pattern)
    regex = literal(f"(?iu){escaped if as_literal else pattern}")
    try:
        analysis.sparkSession.sql(f"VALUES ('' RLIKE {regex})").collect()
    except PySparkException as error:
        raise ValueError(f"{pattern!r} is not a valid regular expression") from error
    condition = " OR ".join(
        f"translate({name}, 'İı', 'ii') RLIKE {regex}" for name in NAME_COLUMNS
    )
    return paginate(
        analysis.filter(condition), DISTRICT_KEYS, SEARCH_HITS, 0, total="results_count"
    )


def to_json_documents(analysis: DataFrame) -> DataFrame:
    """Serialize each district's demographics and per-profession analysis to a JSON ``document``."""

    def profession_struct(profession: str) -> str:
        fields = {field: f"{profession}_{field}" for field in GAP_FIELDS}
        return record(
            **fields, status_description=ratings.status_description(fields["status"])
        )

    document = record(
        **dict(zip(NAME_COLUMNS, NAME_COLUMNS)),
        demographics=f"struct({', '.join(SIZE_COLUMNS)})",
        analysis=record(
            **{profession: profession_struct(profession) for profession in PROFESSIONS}
        ),
    )
    json_expr = f"to_json({document}, map('ignoreNullFields', 'false'))"
    return analysis.select(*DISTRICT_KEYS, *aliased_columns(document=json_expr))


def get_largest_gaps(
    gaps: DataFrame, status: str, limit: int, profession: str | None
) -> DataFrame:
    """Return the districts with the largest deficit or surplus, for one profession or for each."""
    validate_choices("status", [status], (DEFICIT, SURPLUS))
    validate_range("limit", limit, 1, MAX_TOP_ROWS)
    professions = ALL_PROFESSIONS if profession is None else [profession]
    validate_choices("profession", professions, PROFESSIONS)
    filtered = gaps.filter(
        f"status = '{status}' AND {is_in('profession', professions)}"
    )
    order = f"gap {'ASC' if status == DEFICIT else 'DESC'}, il_kod, ilce_kod"
    top_gaps = top_n_per_group(filtered, ["profession"], order, limit)
    return top_gaps.select(
        "profession",
        "rank_no",
        *DISTRICT_KEYS,
        *NAME_COLUMNS,
        "headcount",
        "norm",
        "gap",
    )


def get_top_provinces(gaps: DataFrame, staff: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top provinces by total surplus and by total deficit, without netting the two."""
    validate_range("limit", limit, 1, MAX_TOP_ROWS)
    side_labels = {SURPLUS: "surplus", DEFICIT: "deficit"}
    labelled = with_columns(
        gaps.filter(is_in("status", side_labels)),
        side=map_labels("status", side_labels),
    )
    aggregates = aliased_columns(staff_total="sum(abs(gap))", cases="count(*)")
    totals = labelled.groupBy("side", "il_kod").agg(*aggregates)
    top_provinces = top_n_per_group(totals, ["side"], "staff_total DESC, il_kod", limit)
    name_counts = staff.filter("il_adi IS NOT NULL").groupBy("il_kod", "il_adi").count()
    province_names = name_counts.groupBy("il_kod").agg(
        *aliased_columns(il_adi="min(struct(-count, il_adi)).il_adi")
    )
    return top_provinces.join(province_names, "il_kod", "left").select(
        "side", "rank_no", "il_kod", "il_adi", "staff_total", "cases"
    )


def format_dashboard_rows(gaps: DataFrame) -> DataFrame:
    """Label and round all rows for the dashboard, and number them by descending gap."""
    formatted = gaps.select(
        "profession",
        *aliased_columns(profession_label=ratings.profession_label("profession")),
        *DISTRICT_KEYS,
        *aliased_columns(
            **{name: ratings.display_name(name) for name in NAME_COLUMNS},
            **{
                column: f"round(nvl({column}, 0D), 1)"
                for column in ("headcount", "norm", "gap")
            },
            status_label=ratings.status_label("status"),
        ),
    )
    order = [desc("gap"), *DISTRICT_KEYS, expr(position_in("profession", PROFESSIONS))]
    numbered, _ = add_row_numbers(formatted, order)
    return numbered.select("row_no", *formatted.columns)


def get_top_gap_points(gaps: DataFrame, limit: int = 30) -> DataFrame:
    """Return each profession's highest gaps as labelled points: prediction (x), headcount (y)."""
    validate_range("limit", limit, 1, MAX_TOP_ROWS)
    non_null_gaps = gaps.filter("gap IS NOT NULL")
    top_gaps = top_n_per_group(
        non_null_gaps, ["profession"], "gap DESC, il_kod, ilce_kod", limit
    )
    point_columns = aliased_columns(
        place_label="concat(nvl(il_adi, ''), '-', nvl(ilce_adi, ''))",
        x="bround(prediction, 2)",
        y="headcount",
    )
    return top_gaps.select(
        "profession", "rank_no", *DISTRICT_KEYS, *point_columns, "gap"
    )
