"""Jobs that clean, update, index and split the data before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.jobs import fragments as sql
from tastegrid.operators import changes, indexing, splits
from tastegrid.operators.cold_start import cold_start_causes
from tastegrid.operators.csv_schema import infer_schemas
from tastegrid.operators.matrix import SIDES, union_sides, select_side, valid_ratings
from tastegrid.operators.sizing import union_all
from tastegrid.plans import loading
from tastegrid.sources.store import StoredTable, publish
from tastegrid.sources.tables import read_table
from tastegrid.workspace import output_folder


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names and inferred types of each input file to reveal schema drift."""
    lines = union_all(
        read_table(spark, data_dir, table_name).withColumn(
            "source_table", lit(table_name)
        )
        for table_name in ("rating_lines", "movie_lines")
    )
    return infer_schemas(lines, ["source_table", "file_name"])


INFER_CSV_SCHEMA_SQL = f"""
    WITH lines AS (
        SELECT *, {sql.parse_csv_line("line_text")} AS fields
        FROM (SELECT 'rating_lines' AS source_table, * FROM rating_lines
              UNION ALL SELECT 'movie_lines', * FROM movie_lines)
    ),
    headers AS (
        SELECT source_table, file_name, line_text AS header, fields AS names FROM lines
        QUALIFY row_number() OVER (PARTITION BY source_table, file_name ORDER BY line_no) = 1 AND header <> ''
    ),
    cells AS (
        SELECT source_table, file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS cell
        FROM lines JOIN headers USING (source_table, file_name)
        WHERE line_text <> header AND len(fields) = len(names)
    )
    SELECT source_table, file_name, position, column_name,
           CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL)
                     FILTER (cell <> '') THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                     FILTER (cell <> '') THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) FILTER (cell <> '') THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (cell <> '') AS n_values, count(*) FILTER (cell = '') AS n_empty
    FROM (SELECT *, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers)
    LEFT JOIN cells USING (source_table, file_name, position)
    GROUP BY source_table, file_name, position, column_name
"""


def validate_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ratings to ``valid`` and the rest to ``quarantine``, and return counts per validation result."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return loading.screen_ratings(ratings, movies, output_folder(spark, output_dir))


VALIDATE_RATINGS_SQL = """
    WITH checked AS (
        SELECT *, 1 AS one,
               CASE WHEN user_id IS NULL THEN 'missing_user' WHEN movie_id IS NULL THEN 'missing_movie'
                    WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
                    WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'off_scale' ELSE 'valid' END AS verdict
        FROM ratings
    )
    SELECT verdict, count(one) AS n_rows,
           count(one) - count(DISTINCT (user_id, movie_id, rating, rated_epoch)) FILTER (one = 1) AS n_repeats,
           count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_uncatalogued,
           count(*) FILTER (greatest(user_id, movie_id) > 2147483647 OR least(user_id, movie_id) < -2147483648)
               AS n_wide_ids
    FROM (SELECT unnest(['missing_user', 'missing_movie', 'missing_rating', 'off_scale', 'valid']) AS verdict)
    LEFT JOIN checked USING (verdict) GROUP BY verdict
"""


def latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the rating history to the latest rating per user and movie, and write it to ``matrix``."""
    latest = changes.latest_ratings(read_table(spark, data_dir, "ratings"))
    return publish(latest, f"{output_folder(spark, output_dir)}/matrix")


LATEST_RATINGS_SQL = f"""
    WITH {sql.VALID}
    SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC NULLS LAST, rating DESC) = 1
"""


def merge_rating_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge rating inserts, updates and deletes into the stored ``matrix``, initialized from the ratings export."""
    matrix = StoredTable(spark, f"{output_folder(spark, output_dir)}/matrix")
    if not matrix.exists():
        matrix.replace(changes.latest_ratings(read_table(spark, data_dir, "ratings")))
    return loading.merge_events(matrix, read_table(spark, data_dir, "rating_events"))


MERGE_RATING_EVENTS_SQL = f"""
    WITH {sql.LATEST_EVENTS}, matrix AS ({LATEST_RATINGS_SQL})
    SELECT user_id, movie_id, rating, 'kept' AS origin FROM matrix ANTI JOIN last_events USING (user_id, movie_id)
    UNION ALL
    SELECT user_id, movie_id, last_events.rating, CASE WHEN n_rows IS NULL THEN 'inserted' ELSE 'updated' END
    FROM last_events LEFT JOIN matrix USING (user_id, movie_id) WHERE kind = 'rate'
"""


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming movie lines into the stored ``catalogue``, and write malformed lines to ``quarantine``."""
    folder = output_folder(spark, output_dir)
    catalogue = StoredTable(spark, f"{folder}/catalogue")
    if not catalogue.exists():
        catalogue.replace(read_table(spark, data_dir, "movies"))
    return loading.upsert_entries(
        catalogue, read_table(spark, data_dir, "movie_lines"), f"{folder}/quarantine"
    )


UPSERT_CATALOGUE_SQL = f"""
    WITH good AS (
        SELECT * FROM (SELECT line_id, {sql.parse_csv_line("line_text")} AS fields FROM movie_lines)
        WHERE len(fields) = 3 AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
    ),
    delivered AS (
        SELECT fields[1]::BIGINT AS movie_id, nullif(fields[2], '') AS title, nullif(fields[3], '') AS genres
        FROM good QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
    )
    SELECT *, 'unchanged' AS outcome FROM movies ANTI JOIN delivered USING (movie_id)
    UNION ALL
    SELECT d.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                     WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
                     ELSE 'unchanged' END
    FROM delivered d LEFT JOIN movies m ON d.movie_id = m.movie_id
"""


def index_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index users and movies from 0; write ``user_dictionary``, ``movie_dictionary`` and ``indexed_ratings``."""
    ratings = read_table(spark, data_dir, "ratings")
    folder = output_folder(spark, output_dir)
    ids = indexing.id_dictionary(ratings)
    published = [
        publish(select_side(ids, side, "idx", "n_rows"), f"{folder}/{side}_dictionary")
        for side in SIDES
    ]
    dictionary = union_sides(*published)
    publish(indexing.encode_ids(ratings, dictionary), f"{folder}/indexed_ratings")
    return dictionary


INDEX_IDS_SQL = f"""
    SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx, count(*) AS n_rows
    FROM {sql.unpivot_sides("ratings")} WHERE id IS NOT NULL GROUP BY side, id
"""


def index_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the distinct user names from 0; write ``name_dictionary`` and ``indexed_profiles``."""
    profiles = read_table(spark, data_dir, "user_profiles")
    folder = output_folder(spark, output_dir)
    dictionary = publish(
        indexing.value_dictionary(profiles, "user_name", "n_users"),
        f"{folder}/name_dictionary",
    )
    publish(
        indexing.encode_values(profiles, dictionary, "user_name", "name_idx"),
        f"{folder}/indexed_profiles",
    )
    return dictionary


INDEX_NAMES_SQL = """
    SELECT user_name, row_number() OVER (ORDER BY user_name) - 1 AS idx, count(*) AS n_users
    FROM user_profiles WHERE user_name IS NOT NULL GROUP BY user_name
"""


def sample_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write all ratings for a fraction of the users (10% by default) to ``sample`` as a development dataset."""
    sample = splits.sample_users(read_table(spark, data_dir, "ratings"), fraction)
    return publish(sample, f"{output_folder(spark, output_dir)}/sample")


SAMPLE_USERS_SQL = f"SELECT * FROM ratings WHERE user_id IS NOT NULL AND {sql.draw(keys=('user_id',))} < 0.1"


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating with its assignment in the 80/20 holdout split and the 90/10 tuning split."""
    return read_table(spark, data_dir, "ratings").withColumns(
        {
            "split_80_20": splits.split_number(splits.HOLDOUT_WEIGHTS),
            "split_90_10": splits.split_number(splits.TUNING_WEIGHTS),
        }
    )


WEIGHTED_SPLIT_SQL = f"""
    SELECT *, ({sql.draw()} >= 0.8)::BIGINT AS split_80_20, ({sql.draw()} >= 0.9)::BIGINT AS split_90_10 FROM ratings
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a fold for 4-fold and 10-fold cross-validation."""
    return read_table(spark, data_dir, "ratings").withColumns(
        {f"fold_of_{k}": splits.fold_number(k) for k in (4, 10)}
    )


ASSIGN_FOLDS_SQL = f"""
    SELECT *, floor(4 * {sql.draw()})::BIGINT AS fold_of_4, floor(10 * {sql.draw()})::BIGINT AS fold_of_10 FROM ratings
"""


def union_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training sets of a 3-fold cross-validation, labelling each with its held-out fold."""
    folds = splits.Folds(valid_ratings(read_table(spark, data_dir, "ratings")), k=3)
    return union_all(
        folds.training(fold).withColumn("fold", lit(fold).cast("long"))
        for fold in range(folds.k)
    )


UNION_FOLDS_SQL = f"""
    WITH {sql.VALID}
    SELECT valid.*, fold FROM valid JOIN range(3) AS folds(fold) ON floor(3 * {sql.draw()}) <> fold
"""


def fold_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users and movies in each training set of a 4-fold cross-validation."""
    return splits.Folds(
        valid_ratings(read_table(spark, data_dir, "ratings")), k=4
    ).coverage()


FOLD_TRAINING_SETS_SQL = f"""
    WITH {sql.VALID}, folded AS (SELECT *, floor(4 * {sql.draw()}) AS own FROM valid)
    SELECT fold, count(*) FILTER (own = fold) AS n_test, count(*) FILTER (own <> fold) AS n_train,
           count(DISTINCT user_id) FILTER (own <> fold) AS n_train_users,
           count(DISTINCT movie_id) FILTER (own <> fold) AS n_train_movies,
           avg(rating) FILTER (own <> fold) AS train_mean
    FROM range(4) AS folds(fold) LEFT JOIN folded ON true GROUP BY fold
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings by cold-start cause: unseen user, unseen movie, both or none."""
    valid = valid_ratings(read_table(spark, data_dir, "ratings"))
    return cold_start_causes(*splits.split_by_weights(valid, splits.HOLDOUT_WEIGHTS))


COLD_START_REPORT_SQL = f"""
    WITH {sql.VALID}, training AS (SELECT * FROM valid WHERE {sql.draw()} < 0.8),
    test AS (
        SELECT *, CASE WHEN old_user AND old_movie THEN 'none' WHEN old_movie THEN 'user'
                       WHEN old_user THEN 'movie' ELSE 'both' END AS cause
        FROM (SELECT *, user_id IN (SELECT user_id FROM training) AS old_user,
                     movie_id IN (SELECT movie_id FROM training) AS old_movie
              FROM valid WHERE {sql.draw()} >= 0.8)
    )
    SELECT cause, count(rating) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
    FROM (SELECT unnest(['none', 'user', 'movie', 'both']) AS cause) LEFT JOIN test USING (cause) GROUP BY cause
"""
