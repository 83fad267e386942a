"""DuckDB SQL fragments shared by the jobs' reference queries."""

from __future__ import annotations

IS_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"
VALID = f"valid AS (SELECT * FROM ratings WHERE {IS_VALID})"
PAIRS = f"{VALID}, pairs AS (SELECT user_id, movie_id, max(rating) AS rating FROM valid GROUP BY ALL)"
SCORED = "scored AS (SELECT * FROM scored_ratings WHERE NOT isnan(rating) AND NOT isnan(prediction))"
RATE_EVENTS = f"rate_events AS (SELECT DISTINCT * FROM rating_events WHERE kind = 'rate' AND {IS_VALID})"
LATEST_EVENTS = """last_events AS (
    SELECT * FROM rating_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND (kind = 'delete' OR kind = 'rate' AND rating BETWEEN 0.5 AND 5)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_time DESC, event_id DESC) = 1
)"""
MEAN_RATING = "(SELECT avg(rating) FROM ratings WHERE NOT isnan(rating))"
CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'


def draw(seed: int | str = 42, keys: tuple[str, ...] = ("user_id", "movie_id")) -> str:
    """Build an expression that hashes a row's keys to [0, 1) for split assignment."""
    concat_args = ", ':', ".join([str(seed), *keys])
    return f"(('0x' || md5(concat({concat_args}))[:8])::BIGINT / 4294967296)"


def unpivot_sides(source: str) -> str:
    """Build a subquery that unpivots each row of ``source`` into two: one keyed by user and one by movie."""
    return (
        f"(SELECT 'user' AS side, user_id AS id, * FROM {source} "
        f"UNION ALL SELECT 'movie' AS side, movie_id AS id, * FROM {source})"
    )


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def rmse(prediction: str = "prediction") -> str:
    """Build an aggregate expression for the root mean squared error."""
    return f"sqrt(avg(pow(rating - ({prediction})::DOUBLE, 2)))"


def position(score: str = "prediction", keys: str = "user_id") -> str:
    """Build a window expression that ranks rows by descending ``score``, partitioned by ``keys``."""
    return f"row_number() OVER (PARTITION BY {keys} ORDER BY {score} DESC, movie_id, rating DESC)"


def ndcg(source: str, score: str = "prediction", keys: str = "user_id") -> str:
    """Build a subquery that computes each user's NDCG with no rank cutoff."""
    return f"""(
        SELECT {keys}, count(*) AS n_items, sum(rating / log2(place + 1)) AS dcg,
               sum(rating / log2(ideal_place + 1)) AS idcg, dcg / nullif(idcg, 0) AS ndcg
        FROM (SELECT *, {position(score, keys)} AS place, {position("rating", keys)} AS ideal_place FROM {source})
        GROUP BY {keys}
    )"""


def utc_date(timestamp: str) -> str:
    """Build an expression that converts a timestamp to a UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def parse_csv_line(line: str) -> str:
    """Build an expression that parses a CSV line into a list of unquoted values, or null if it is malformed."""
    return f"""CASE WHEN regexp_full_match({line}, '{CSV_FIELD}(,{CSV_FIELD})*') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all({line} || ',', '{CSV_FIELD},', 1)
    ] END"""


def baseline_scores(train_filter: str, test_filter: str, damping: int | str = 5) -> str:
    """Build a subquery of the test rows in ``valid`` with the training ``mean`` and bias baseline ``prediction``."""
    bias_expr = f"(sum(rating) - count(*) * (SELECT avg(rating) FROM training)) / (count(*) + {damping}) AS shift"
    return f"""(
        WITH training AS MATERIALIZED (SELECT * FROM valid WHERE {train_filter})
        SELECT user_id, movie_id, rating, mean, mean + users.shift + films.shift AS prediction
        FROM (SELECT *, (SELECT avg(rating) FROM training) AS mean FROM valid WHERE {test_filter})
        LEFT JOIN (SELECT user_id, {bias_expr} FROM training GROUP BY user_id) AS users USING (user_id)
        LEFT JOIN (SELECT movie_id, {bias_expr} FROM training GROUP BY movie_id) AS films USING (movie_id)
    )"""


def baseline_trial(train_filter: str, test_filter: str, **params: int) -> str:
    """Build a single-row query with the parameters, row counts and error metrics of one bias baseline trial."""
    return f"""
        SELECT {", ".join(f"{value}::BIGINT AS {name}" for name, value in params.items())},
               (SELECT count(*) FROM valid WHERE {train_filter}) AS n_train, count(*) AS n_scored,
               {rmse("mean")} AS baseline_rmse, {rmse()} AS rmse
        FROM {baseline_scores(train_filter, test_filter, params.get("damping", 5))} WHERE prediction IS NOT NULL
    """


_TUNING_FOLD = f"CASE WHEN {draw()} < 0.9 THEN floor(3 * {draw(43)}) END"
_TUNING_TRIALS = " UNION ALL ".join(
    baseline_trial(
        f"{_TUNING_FOLD} <> {fold}",
        f"{_TUNING_FOLD} = {fold}",
        damping=damping,
        fold=fold,
    )
    for damping in (1, 5, 25)
    for fold in range(3)
)
BASELINE_GRID = f"""(
    SELECT *, avg_rmse IS NOT NULL AND rank() OVER (ORDER BY avg_rmse, damping) = 1 AS is_best
    FROM (SELECT damping, fold, n_scored, rmse, avg(rmse) OVER (PARTITION BY damping) AS avg_rmse
          FROM ({_TUNING_TRIALS}))
)"""
TUNED_BASELINE = f"""(
    WITH best AS MATERIALIZED (SELECT min(damping) AS damping FROM {BASELINE_GRID} WHERE is_best),
    scored AS MATERIALIZED (
        SELECT * FROM {baseline_scores(f"{draw()} < 0.9", f"{draw()} >= 0.9", "(SELECT damping FROM best)")}
        WHERE prediction IS NOT NULL
    )
    SELECT (SELECT damping FROM best) AS damping, (SELECT count(*) FROM valid WHERE {draw()} < 0.9) AS n_train,
           (SELECT count(*) FROM scored) AS n_scored, count(ndcg) AS n_users,
           (SELECT {rmse("mean")} FROM scored) AS baseline_rmse, (SELECT {rmse()} FROM scored) AS rmse,
           avg(ndcg) AS mean_ndcg, min(ndcg) AS min_ndcg, max(ndcg) AS max_ndcg
    FROM {ndcg("scored")}
)"""
