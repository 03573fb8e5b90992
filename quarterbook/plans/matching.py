"""Record linkage for rows that cannot be matched to an operator by tax id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    expr,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_replace,
    right,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    trim,
    when,
)

from quarterbook.functions.tax_id import (
    is_repeated_digit,
    normalize_tax_id,
    validate_tax_id,
)
from quarterbook.functions.text import digits_only, empty_to_null, normalize_key
from quarterbook.operators.edit_distance import edit_distance_join
from quarterbook.operators.lookup import lookup
from quarterbook.operators.projection import with_columns_once
from quarterbook.schemas import OPERATOR_COLUMNS, SUMMARY_KEY
from quarterbook.storage.workspace import materialize

MAX_NAME_DISTANCE = 2

# Score contributed by each feature that two records share. No single feature reaches MIN_LINK_SCORE, because
# ids can be reassigned, names are not unique and addresses can pass to another company.
MATCH_FEATURE_WEIGHTS = {
    "tax_id_start": 4,
    "tax_id_end": 4,
    "registration_id": 3,
    "name": 3,
    "name_in_city": 1,
    "trade_name": 2,
    "email": 4,
    "phone": 4,
    "fax": 2,
    "representative": 3,
    "street_address": 3,
    "postcode": 1,
}
MIN_LINK_SCORE = 5

# Minimum score difference between the best candidate and the runner-up.
MIN_LINK_MARGIN = 2


def find_stale_summaries(
    summaries: DataFrame, operators: DataFrame, expenses: DataFrame
) -> DataFrame:
    """The summaries whose name and state no operator has now, with the one that bore the name, if unique."""
    stale = summaries.join(
        operators.select(*SUMMARY_KEY).distinct(), list(SUMMARY_KEY), "left_anti"
    )
    name_history = operators.select("razao_social", "cnpj").union(
        expenses.select("razao_social", "cnpj")
    )
    candidates = (
        name_history.distinct()
        .groupBy("razao_social")
        .agg(
            count("*").alias("candidate_count"),
            expr("IF(count(*) = 1, min(cnpj), NULL) AS cnpj"),
        )
    )
    current = operators.selectExpr(
        "cnpj", "razao_social AS current_name", "uf AS current_uf"
    )
    return lookup(
        stale.join(candidates, "razao_social", "left"), current, ["cnpj"]
    ).selectExpr(
        *SUMMARY_KEY,
        "total_despesas",
        "coalesce(candidate_count, 0) AS candidate_count",
        *current.columns,
    )


def match_nearest_names(
    staged: DataFrame, operators: DataFrame, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Match each unknown tax id and name in a batch to the nearest operator name by case-insensitive edit distance."""
    normalized = staged.select(
        normalize_tax_id("cnpj").alias("cnpj"),
        trim("razao_social").alias("razao_social"),
    )
    row_counts = (
        normalized.filter("razao_social != ''")
        .groupBy("cnpj", "razao_social")
        .agg(count("*").alias("row_count"))
    )
    unmatched = lookup(row_counts, operators.select("cnpj"), ["cnpj"], "left_anti")
    orphans = materialize(unmatched.withColumn("probe", lower("razao_social")))

    names = operators.select(
        lower("razao_social").alias("target"),
        struct("cnpj", "razao_social").alias("bearer"),
    )
    operator_by_name = names.groupBy("target").agg(F.min("bearer").alias("bearer"))
    # An exact match is always the nearest, so run the fuzzy join only for names without one.
    exact_candidates = orphans.selectExpr(
        "probe", "probe AS target", "0 AS distance"
    ).distinct()
    unmatched_names = exact_candidates.join(
        operator_by_name, "target", "left_anti"
    ).select("probe")
    candidates = edit_distance_join(
        unmatched_names, names.select("target"), max_distance
    ).unionByName(exact_candidates)
    nearest = (
        lookup(candidates, operator_by_name, ["target"], "inner")
        .groupBy("probe")
        .agg(F.min(struct("distance", "bearer")).alias("best"))
    )
    return lookup(orphans, nearest, ["probe"]).selectExpr(
        "cnpj",
        "razao_social",
        "row_count",
        "best.bearer.cnpj AS matched_cnpj",
        "best.bearer.razao_social AS matched_name",
        "best.distance AS distance",
    )


def link_registrations(registry: DataFrame, operators: DataFrame) -> DataFrame:
    """Link registry rows that have no usable tax id to known operators.

    A tax id is usable if it passes validation or belongs to a stored operator; repeated-digit placeholders are
    never usable. An operator's profile includes its stored row and all its registry rows, so former names and
    addresses can also match.

    Returns one row per registry row without a usable tax id, with its best candidate, ``score`` and ``evidence``.
    ``decision`` is ``linked``, ``ambiguous`` (the runner-up's score is too close) or ``unlinked`` (the score is
    too low). ``matched_cnpj`` and ``matched_name`` are set only for linked rows.
    """
    known_operators = operators.filter(~is_repeated_digit("cnpj")).withColumn(
        "digits", col("cnpj")
    )
    registrations = with_columns_once(registry, {"digits": normalize_tax_id("cnpj")})
    registrations = lookup(
        registrations,
        known_operators.selectExpr("digits", "true AS is_known"),
        ["digits"],
    )
    unidentified = registrations.filter(
        isnull("is_known") & (validate_tax_id("digits") != "valid")
    )

    profile_columns = [
        "digits",
        *(
            name
            for name in OPERATOR_COLUMNS
            if name not in ("cnpj", "data_registro_ans")
        ),
    ]
    profiles = known_operators.select(*profile_columns).union(
        registrations.filter("is_known").select(*profile_columns)
    )
    records = profiles.withColumn("candidate", col("digits")).unionByName(
        unidentified.select("row_seq", *profile_columns), allowMissingColumns=True
    )
    features = materialize(_extract_match_features(records))
    probe_features = features.filter("row_seq IS NOT NULL").drop("candidate")
    best_candidates = find_best_candidates(
        probe_features, features.filter("candidate IS NOT NULL").drop("row_seq")
    )

    decision = expr(
        f"""CASE WHEN coalesce(score, 0) < {MIN_LINK_SCORE} THEN 'unlinked'
                 WHEN score - runner_up < {MIN_LINK_MARGIN} THEN 'ambiguous' ELSE 'linked' END"""
    )
    classified = unidentified.join(best_candidates, "row_seq", "left").withColumn(
        "decision", decision
    )
    linked = classified.withColumn(
        "matched_cnpj", expr("IF(decision = 'linked', candidate, NULL)")
    )
    names = operators.selectExpr("cnpj AS matched_cnpj", "razao_social AS matched_name")
    return lookup(linked, names, ["matched_cnpj"]).selectExpr(
        "row_seq",
        "cnpj",
        "razao_social",
        "decision",
        "matched_cnpj",
        "matched_name",
        "candidate AS best_candidate",
        "int(coalesce(score, 0)) AS score",
        "evidence",
    )


def find_best_candidates(
    probe_features: DataFrame, candidate_features: DataFrame
) -> DataFrame:
    """Return each probe row's best candidate and runner-up score. The result is identical to scoring every operator.

    Each row's features are sorted by ascending frequency. Every suffix of that list becomes a query (hashed into the
    ``question`` column) that uses its first feature as the blocking key. An operator gets its full score from the
    query that starts at the rarest feature it shares with the row. A frequent feature is followed only by more
    frequent ones, so the many rows that have it produce the same few queries. Each distinct query is scored once and
    keeps its top two operators, which avoids joining every row to every operator that shares a frequent feature.
    """
    feature_key = ["kind", "value"]
    with_frequency = lookup(
        probe_features,
        candidate_features.groupBy(*feature_key).agg(count("*").alias("owners")),
        feature_key,
        "inner",
    )
    sorted_features = with_frequency.groupBy("row_seq").agg(
        sort_array(collect_list(struct("owners", *feature_key))).alias("clues")
    )
    suffixes_expr = "transform(clues, (_, i) -> slice(clues, i + 1, size(clues)))"
    suffixes = sorted_features.selectExpr(
        "row_seq", f"explode({suffixes_expr}) AS tail"
    )
    suffixes = materialize(suffixes.withColumn("question", sha2(to_json("tail"), 256)))

    queries = suffixes.selectExpr(
        "question", "tail", "tail[0].kind AS kind", "tail[0].value AS value"
    ).distinct()
    candidate_pairs = lookup(candidate_features, queries, feature_key, "inner").select(
        "question", "candidate", inline("tail")
    )
    matched_features = lookup(
        candidate_pairs, candidate_features, ["candidate", *feature_key], "left_semi"
    )
    weight = expr(
        f"map({', '.join(f'{kind!r}, {points}' for kind, points in MATCH_FEATURE_WEIGHTS.items())})[kind]"
    )
    scored = matched_features.groupBy("question", "candidate").agg(
        (-F.sum(weight)).alias("penalty"),
        array_join(sort_array(collect_list("kind")), ";").alias("evidence"),
    )
    rank = row_number().over(
        Window.partitionBy("question").orderBy("penalty", "candidate")
    )
    top_candidates = scored.withColumn("place", rank).filter("place <= 2")

    ranked = sort_array(collect_list(struct("penalty", "candidate", "evidence"))).alias(
        "ranked"
    )
    row_candidates = lookup(
        suffixes.select("row_seq", "question"), top_candidates, ["question"], "inner"
    )
    return (
        row_candidates.groupBy("row_seq")
        .agg(ranked)
        .selectExpr(
            "row_seq",
            "ranked[0].candidate AS candidate",
            "-ranked[0].penalty AS score",
            "ranked[0].evidence AS evidence",
            "coalesce(-get(filter(ranked, it -> it.candidate != ranked[0].candidate), 0).penalty, 0) AS runner_up",
        )
    )


def _extract_match_features(records: DataFrame) -> DataFrame:
    """Explode each record into one row per normalized, non-empty match feature."""

    def concat_if_both_present(first: Column, second: Column) -> Column:
        return concat(empty_to_null(first), lit(" "), empty_to_null(second))

    partial_id = when(
        (length("digits") >= 8) & ~is_repeated_digit("digits"), col("digits")
    )
    normalized_name = normalize_key(
        regexp_replace("razao_social", r"(?iU)\s(?:ltda|s[./]?a)\.?\s*+\z", "")
    )
    feature_exprs = {
        "tax_id_start": left(partial_id, lit(8)),
        "tax_id_end": right(partial_id, lit(8)),
        "registration_id": ltrim(digits_only("registro_operadora"), lit("0")),
        "name": col("name"),
        "name_in_city": concat_if_both_present(col("name"), normalize_key("cidade")),
        "trade_name": normalize_key("nome_fantasia"),
        "email": lower(trim("endereco_eletronico")),
        "phone": digits_only("telefone"),
        "fax": digits_only("fax"),
        "representative": normalize_key("representante"),
        "street_address": concat_if_both_present(
            normalize_key("logradouro"), normalize_key("numero")
        ),
        "postcode": digits_only("cep"),
    }
    feature_map = create_map(
        *(part for kind, value in feature_exprs.items() for part in (lit(kind), value))
    )
    features = records.withColumn("name", normalized_name).select(
        "row_seq", "candidate", explode(feature_map).alias("kind", "value")
    )
    return features.filter("value != ''").distinct()
