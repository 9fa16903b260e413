"""DuckDB reference queries for the rating reports."""

from hostlens.queries.common_sql import (
    COMPLETE_RATINGS,
    PREDICTION,
    RATING_LINES,
    SCORED_RATINGS,
    TRIMMED_LINE,
)

RATING_FILE_VALIDATION = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (NOT is_blank AND n_fields < 3) AS n_short,
       count(*) FILTER (NOT is_blank AND n_fields >= 3 AND NOT is_valid) AS n_bad_number,
       count(*) FILTER (is_valid) AS n_valid, min(line_no) FILTER (NOT is_valid) AS first_bad_line,
       bool_and(is_valid) AS loadable
FROM (SELECT *, {TRIMMED_LINE} = '' AS is_blank, len(string_split(line, chr(9))) AS n_fields,
             row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
      FROM {RATING_LINES})
GROUP BY file_name"""

MERGED_RATINGS = f"""
WITH kept AS (SELECT * FROM {COMPLETE_RATINGS} QUALIFY row_number()
              OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
uploaded AS (SELECT * FROM {RATING_LINES} WHERE is_valid
             QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY line_id DESC) = 1)
SELECT user_id, product_id, coalesce(uploaded.rating, kept.rating) AS rating,
       CASE WHEN kept.rating IS NULL THEN 'inserted' WHEN uploaded.rating <> kept.rating THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM kept FULL JOIN uploaded USING (user_id, product_id)"""

RATING_PAIRS = "SELECT user_id, product_id FROM ratings"

PREDICTED_RATINGS = f"""
SELECT user_id, product_id, {PREDICTION} AS prediction
FROM ratings JOIN user_factors u USING (user_id) JOIN product_factors p USING (product_id)"""

JOINED_PREDICTIONS = f"""
SELECT user_id, product_id, r.rating, prediction
FROM {COMPLETE_RATINGS} r JOIN {SCORED_RATINGS} USING (user_id, product_id) WHERE prediction IS NOT NULL"""

MEAN_SQUARED_ERROR = f"""
SELECT n_scored, n_unscored, n_joined, mse, mse_per_rating
FROM (SELECT count(prediction) AS n_scored, count(*) - n_scored AS n_unscored,
             avg((rating - prediction) ^ 2) AS mse_per_rating FROM {SCORED_RATINGS}),
     (SELECT count(*) AS n_joined, avg((rating - prediction) ^ 2) AS mse FROM ({JOINED_PREDICTIONS}))"""

PRODUCT_RATING_SUMMARY = f"""
SELECT product_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       count(prediction) AS n_scored, avg(prediction) AS mean_prediction, avg((rating - prediction) ^ 2) AS mse
FROM {SCORED_RATINGS} GROUP BY product_id"""

RANKING_QUALITY = f"""
WITH ranked AS (SELECT user_id, bool_or(rating >= 4) AS liked,
                       row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, product_id) AS place
                FROM {SCORED_RATINGS} WHERE prediction IS NOT NULL GROUP BY user_id, product_id, prediction)
SELECT user_id, count(*) AS n_products, n_liked, count(*) FILTER (liked AND place <= 10) AS n_hits,
       coalesce(sum(1 / log2(place + 1)) FILTER (liked AND place <= 10), 0)
           / sum(1 / log2(place + 1)) FILTER (place <= least(10, n_liked)) AS ndcg
FROM (SELECT *, count(*) FILTER (liked) OVER (PARTITION BY user_id) AS n_liked FROM ranked)
WHERE n_liked > 0 GROUP BY user_id, n_liked"""

TOP_PRODUCTS_PER_USER = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, product_id) AS product_rank,
       product_id, prediction
FROM (SELECT user_id, product_id, {PREDICTION} AS prediction FROM user_factors u, product_factors p)
ANTI JOIN ratings USING (user_id, product_id)
QUALIFY product_rank <= 10"""

CO_RATED_PRODUCTS = """
WITH raters AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n
                FROM (SELECT DISTINCT user_id, product_id FROM ratings WHERE user_id IS NOT NULL))
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY jaccard DESC, other_product_id) AS partner_rank,
       other_product_id, n_both, jaccard
FROM (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_both,
             n_both / (a.n + b.n - n_both) AS jaccard
      FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.product_id <> b.product_id
      GROUP BY a.product_id, b.product_id, a.n, b.n HAVING n_both >= 2)
QUALIFY partner_rank <= 10"""

_BIAS_ITERATION_CTES = ",".join(
    f"""
products_{iteration} AS MATERIALIZED (SELECT product_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
                                  FROM rated JOIN users_{iteration - 1} USING (user_id) GROUP BY product_id),
users_{iteration} AS MATERIALIZED (SELECT user_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
                               FROM rated JOIN products_{iteration} USING (product_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

RATING_BIAS_BASELINE = f"""
WITH rated AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM {COMPLETE_RATINGS}),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM rated), {_BIAS_ITERATION_CTES}
SELECT side, id, n AS n_ratings, (SELECT any_value(mean) FROM rated) + bias AS baseline
FROM (SELECT 'user' AS side, user_id AS id, n, bias FROM users_10
      UNION ALL SELECT 'product', product_id, n, bias FROM products_10)"""
