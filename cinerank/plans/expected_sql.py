"""DuckDB SQL stating what the deterministic jobs return.

Each constant is one self-contained statement over the raw tables registered as
views under their table names (ratings, movies, feedback, lookups, ...). Tests
run these in DuckDB and compare the results with the Spark jobs. Scores are
compared after rounding to 9 decimals wherever they decide an order, exactly as
the jobs do.
"""

CLEAN_RATINGS = """
clean_ratings AS (
  SELECT user_id, movie_id, max(rating) AS rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
  GROUP BY user_id, movie_id, ts
)"""

CLEAN_MOVIES = """
clean_movies AS (
  SELECT movie_id, title, genres FROM (
    SELECT movie_id, title, genres,
           row_number() OVER (PARTITION BY movie_id ORDER BY title, genres NULLS FIRST) AS rn
    FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL)
  WHERE rn = 1
)"""

CATALOG = CLEAN_RATINGS + "," + CLEAN_MOVIES + """,
item_stats AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count FROM clean_ratings GROUP BY movie_id
),
catalog_base AS (
  SELECT m.movie_id, m.title, coalesce(m.genres, 'Unknown') AS genres,
         CASE WHEN regexp_extract(m.title, '\\((\\d{4})\\)\\s*$', 1) <> ''
              THEN CAST(regexp_extract(m.title, '\\((\\d{4})\\)\\s*$', 1) AS INTEGER) END AS year,
         string_split(coalesce(m.genres, 'Unknown'), '|') AS genre_list,
         coalesce(s.avg_rating, 0.0) AS avg_rating,
         CAST(coalesce(s.rating_count, 0) AS BIGINT) AS rating_count,
         lower(m.title || ' ' || coalesce(m.genres, 'Unknown')) AS search_text
  FROM clean_movies m LEFT JOIN item_stats s USING (movie_id)
),
priors AS (
  SELECT avg(avg_rating) AS c, quantile_cont(rating_count, 0.75) AS m FROM catalog_base
),
catalog AS (
  SELECT b.*,
         CASE WHEN b.rating_count + p.m = 0 THEN p.c
              ELSE (b.rating_count * b.avg_rating + p.m * p.c) / (b.rating_count + p.m) END AS weighted_score
  FROM catalog_base b, priors p
),
candidates AS (
  SELECT * FROM catalog WHERE avg_rating >= 3.5 AND rating_count >= 200
)"""

FEEDBACK_STATE_CTE = """
valid_feedback AS (
  SELECT DISTINCT seq, user_id, movie_id, action FROM feedback
  WHERE action IN ('like', 'dislike', 'clear', 'reset')
),
resets AS (
  SELECT user_id, max(seq) AS reset_seq FROM valid_feedback WHERE action = 'reset' GROUP BY user_id
),
decided AS (
  SELECT f.user_id, f.movie_id, arg_max(f.action, f.seq) AS action, max(f.seq) AS seq
  FROM valid_feedback f LEFT JOIN resets r USING (user_id)
  WHERE f.action IN ('like', 'dislike', 'clear') AND f.movie_id IS NOT NULL
    AND (r.reset_seq IS NULL OR f.seq > r.reset_seq)
  GROUP BY f.user_id, f.movie_id
),
feedback_state AS (
  SELECT user_id, movie_id, CASE action WHEN 'like' THEN 'liked' ELSE 'disliked' END AS state, seq AS last_seq
  FROM decided WHERE action <> 'clear'
)"""

PERSONAL = CATALOG + "," + FEEDBACK_STATE_CTE + """,
user_genres AS (
  SELECT u.user_id,
         list_sort(coalesce(list_distinct(list(g) FILTER (WHERE s.state = 'liked' AND g IS NOT NULL)), [])) AS liked_genres,
         list_sort(coalesce(list_distinct(list(g) FILTER (WHERE s.state = 'disliked' AND g IS NOT NULL)), [])) AS disliked_genres
  FROM (SELECT DISTINCT user_id FROM feedback_state) u
  LEFT JOIN feedback_state s USING (user_id)
  LEFT JOIN (SELECT movie_id, unnest(genre_list) AS g FROM catalog) c ON c.movie_id = s.movie_id
  GROUP BY u.user_id
),
personal AS (
  SELECT u.user_id, c.movie_id, c.avg_rating, c.rating_count, c.search_text, c.weighted_score AS rank_score,
         CAST((CASE WHEN s.state = 'liked' THEN 0.6 ELSE 0.0 END)
         + (CASE WHEN s.state = 'disliked' THEN -0.8 ELSE 0.0 END)
         + (CASE WHEN len(list_intersect(c.genre_list, u.liked_genres)) > 0 THEN 0.12 ELSE 0.0 END)
         + (CASE WHEN len(list_intersect(c.genre_list, u.disliked_genres)) > 0 THEN -0.15 ELSE 0.0 END) AS DOUBLE) AS boost
  FROM user_genres u CROSS JOIN candidates c
  LEFT JOIN feedback_state s ON s.user_id = u.user_id AND s.movie_id = c.movie_id
)"""

PREPARE_RATINGS = "WITH " + CLEAN_RATINGS + " SELECT user_id, movie_id, rating, ts FROM clean_ratings"

PREPARE_MOVIES = "WITH " + CLEAN_MOVIES + " SELECT movie_id, title, genres FROM clean_movies"

PREPARE_TAGS = """
SELECT user_id, movie_id, tag, ts FROM movie_tags
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL AND ts IS NOT NULL"""

MOVIE_CATALOG = "WITH " + CATALOG + """
SELECT movie_id, title, genres, year, genre_list, avg_rating, rating_count, weighted_score, search_text
FROM catalog"""

CATALOG_PRIORS = "WITH " + CATALOG + """
SELECT CAST(count(*) AS BIGINT) AS catalog_size,
       CAST(count(*) FILTER (WHERE rating_count > 0) AS BIGINT) AS rated_movies,
       avg(avg_rating) AS mean_of_means,
       quantile_cont(rating_count, 0.75) AS vote_prior
FROM catalog"""

TOP_WEIGHTED_MOVIES = "WITH " + CATALOG + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY round(weighted_score, 9) DESC, avg_rating DESC, movie_id) AS INTEGER) AS rank,
         movie_id, title, year, avg_rating, rating_count, weighted_score
  FROM candidates) WHERE rank <= 10"""

CATALOG_FACETS = "WITH " + CATALOG + """
SELECT (SELECT coalesce(list_sort(list(DISTINCT g)), []) FROM (SELECT unnest(genre_list) AS g FROM catalog)
        WHERE NOT regexp_matches(g, '^\\s*$')) AS genres,
       CAST(coalesce(min(year), 1900) AS INTEGER) AS year_min,
       CAST(coalesce(max(year), 2100) AS INTEGER) AS year_max
FROM catalog"""

CATALOG_FILTER = "WITH " + CATALOG + """
SELECT movie_id, title, year, genre_list, avg_rating, rating_count, weighted_score FROM catalog
WHERE len(list_intersect(genre_list, ['Comedy', 'Drama'])) > 0
  AND (year IS NULL OR year BETWEEN 1990 AND 2010)
  AND avg_rating >= 3.5 AND rating_count >= 200"""

RANK_STRATEGIES_CTE = """,
bounds AS (SELECT min(rating_count) AS vmin, max(rating_count) AS vmax FROM candidates),
strategies AS (
  SELECT movie_id, avg_rating, weighted_score AS score_weighted, avg_rating AS score_average,
         CAST(rating_count AS DOUBLE) AS score_votes,
         0.5 * weighted_score + 0.35 * avg_rating
           + 0.15 * ((rating_count - vmin) / (vmax - vmin + 1e-9)) AS score_blend
  FROM candidates, bounds
)"""

RANK_STRATEGIES = "WITH " + CATALOG + RANK_STRATEGIES_CTE + """
SELECT movie_id, score_weighted, score_average, score_votes, score_blend FROM strategies"""

STRATEGY_TOP_LISTS = "WITH " + CATALOG + RANK_STRATEGIES_CTE + """,
long AS (
  SELECT 'weighted' AS strategy, movie_id, score_weighted AS score, avg_rating FROM strategies
  UNION ALL SELECT 'average', movie_id, score_average, avg_rating FROM strategies
  UNION ALL SELECT 'votes', movie_id, score_votes, avg_rating FROM strategies
  UNION ALL SELECT 'blend', movie_id, score_blend, avg_rating FROM strategies
)
SELECT * FROM (
  SELECT strategy,
         CAST(row_number() OVER (PARTITION BY strategy ORDER BY round(score, 9) DESC, avg_rating DESC, movie_id) AS INTEGER) AS rank,
         movie_id, score, avg_rating
  FROM long) WHERE rank <= 10"""

RESULT_TABLE = "WITH " + CATALOG + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY round(weighted_score, 9) DESC, avg_rating DESC, movie_id) AS INTEGER) AS rank,
         movie_id, title, year, genres, round(avg_rating, 2) AS avg_rating, rating_count AS votes,
         round(weighted_score, 3) AS score
  FROM candidates) WHERE rank <= 20"""

EXPLANATION_REASONS = "WITH " + CATALOG + """
SELECT movie_id,
       CASE WHEN avg_rating >= 4.2 AND rating_count >= 1000 THEN 'highly_rated'
            WHEN rating_count >= 2000 THEN 'popular' ELSE 'content_match' END AS reason
FROM catalog"""

POPULARITY_CTE = """,
popularity AS (
  SELECT movie_id, CAST(row_number() OVER (ORDER BY round(weighted_score, 9) DESC, movie_id) - 1 AS BIGINT) AS position
  FROM catalog
)"""

POPULARITY_RANK = "WITH " + CATALOG + POPULARITY_CTE + " SELECT movie_id, position FROM popularity"

FEEDBACK_STATE = "WITH " + FEEDBACK_STATE_CTE + " SELECT user_id, movie_id, state, last_seq FROM feedback_state"

FEEDBACK_COUNTS = "WITH " + FEEDBACK_STATE_CTE + """
SELECT user_id, CAST(count(*) FILTER (WHERE state = 'liked') AS BIGINT) AS liked,
       CAST(count(*) FILTER (WHERE state = 'disliked') AS BIGINT) AS disliked
FROM feedback_state GROUP BY user_id"""

FEEDBACK_GENRES = "WITH " + PERSONAL + " SELECT user_id, liked_genres, disliked_genres FROM user_genres"

PERSONAL_SCORES = "WITH " + PERSONAL + """
SELECT user_id, movie_id, rank_score, boost, rank_score + boost AS personal_score FROM personal"""

_TOP_PICKS_BODY = """
picks AS (
  SELECT user_id, movie_id, rank_score + boost AS personal_score, avg_rating FROM personal
  UNION ALL
  SELECT CAST(NULL AS BIGINT), movie_id, weighted_score, avg_rating FROM candidates
)
SELECT * FROM (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(personal_score, 9) DESC, avg_rating DESC, movie_id) AS INTEGER) AS rank,
         movie_id, personal_score, avg_rating
  FROM picks) WHERE rank <= 10"""

BROWSE_TOP_PICKS = "WITH " + PERSONAL + "," + _TOP_PICKS_BODY

BROWSE_ACCLAIMED = ("WITH " + PERSONAL.replace(
    "candidates AS (\n  SELECT * FROM catalog WHERE avg_rating >= 3.5 AND rating_count >= 200\n)",
    "candidates AS (\n  SELECT * FROM catalog WHERE avg_rating >= 3.5 AND rating_count >= 200\n"
    "    AND avg_rating >= 4.2 AND rating_count >= 800\n)") + "," + _TOP_PICKS_BODY)

RESOLVE_TITLES = """
SELECT l.lookup_id, l.user_id, t.movie_id
FROM lookups l
LEFT JOIN (SELECT title, min(movie_id) AS movie_id FROM movies WHERE title IS NOT NULL GROUP BY title) t
  ON l.text = t.title
WHERE l.kind = 'similar'"""

POSTER_ENRICHMENT = "WITH " + CLEAN_MOVIES + """,
named AS (
  SELECT movie_id,
         regexp_replace(regexp_replace(regexp_replace(title, '\\s*\\(\\d{4}\\)\\s*$', ''), '`', '', 'g'),
                        '^\\s+|\\s+$', '', 'g') AS name,
         CASE WHEN regexp_extract(title, '\\((\\d{4})\\)\\s*$', 1) <> ''
              THEN CAST(regexp_extract(title, '\\((\\d{4})\\)\\s*$', 1) AS INTEGER) END AS year
  FROM clean_movies
),
best AS (
  SELECT query, year, min({'p': position, 'i': poster_path}).i AS image
  FROM poster_results WHERE poster_path IS NOT NULL GROUP BY query, year
)
SELECT n.movie_id,
       CASE WHEN c.url IS NOT NULL THEN 'cache' WHEN b1.image IS NOT NULL THEN 'search_year'
            WHEN b2.image IS NOT NULL THEN 'search_any' ELSE 'none' END AS source,
       coalesce(c.url, b1.image, b2.image) AS image
FROM named n
LEFT JOIN poster_cache c ON c.movie_id = n.movie_id
LEFT JOIN best b1 ON b1.query = n.name AND b1.year = n.year AND n.year > 1800
LEFT JOIN best b2 ON b2.query = n.name AND b2.year IS NULL"""

TIME_SPLIT = "WITH " + CLEAN_RATINGS + """,
cut AS (
  SELECT ts AS cutoff FROM (
    SELECT ts, row_number() OVER (ORDER BY ts) AS rn, count(*) OVER () AS n FROM clean_ratings)
  WHERE rn = CAST(ceil(0.8 * n) AS BIGINT)
)
SELECT CAST(cutoff AS BIGINT) AS cutoff,
       CAST(count(*) FILTER (WHERE ts <= cutoff) AS BIGINT) AS train_rows,
       CAST(count(*) FILTER (WHERE ts > cutoff) AS BIGINT) AS test_rows
FROM clean_ratings, cut GROUP BY cutoff"""

ELIGIBLE_CTE = """,
eligible AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS n_ratings FROM clean_ratings GROUP BY user_id HAVING count(*) >= 8
),
split AS (
  SELECT r.user_id, r.movie_id, r.ts, r.rating,
         CASE WHEN row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts DESC, r.movie_id DESC) = 1
              THEN 'holdout' ELSE 'history' END AS role
  FROM clean_ratings r SEMI JOIN eligible e ON r.user_id = e.user_id
),
history AS (SELECT DISTINCT user_id, movie_id FROM split WHERE role = 'history'),
holdout AS (SELECT user_id, movie_id FROM split WHERE role = 'holdout')"""

ELIGIBLE_USERS = "WITH " + CLEAN_RATINGS + ELIGIBLE_CTE + " SELECT user_id, n_ratings FROM eligible"

EVALUATED_USERS = "WITH " + CLEAN_RATINGS + ELIGIBLE_CTE + " SELECT CAST(count(*) AS BIGINT) AS users FROM eligible"

LEAVE_LAST_OUT = "WITH " + CLEAN_RATINGS + ELIGIBLE_CTE + " SELECT user_id, movie_id, ts, rating, role FROM split"

SEED_ITEMS = "WITH " + CLEAN_RATINGS + ELIGIBLE_CTE + """
SELECT user_id, seed_id, seed_liked FROM (
  SELECT user_id, movie_id AS seed_id, rating >= 4.0 AS seed_liked,
         row_number() OVER (PARTITION BY user_id ORDER BY (rating >= 4.0) DESC, ts DESC, movie_id DESC) AS rn
  FROM split WHERE role = 'history') WHERE rn = 1"""

POPULAR_CTE = """,
popular AS (
  SELECT * FROM (
    SELECT e.user_id, p.movie_id,
           CAST(row_number() OVER (PARTITION BY e.user_id ORDER BY p.position) AS INTEGER) AS rank
    FROM eligible e CROSS JOIN popularity p
    WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = e.user_id AND h.movie_id = p.movie_id))
  WHERE rank <= 20
)"""

POPULAR_RECOMMENDATIONS = ("WITH " + CATALOG + POPULARITY_CTE + ELIGIBLE_CTE + POPULAR_CTE
                           + " SELECT user_id, rank, movie_id FROM popular")

POPULARITY_METRIC_CURVES = ("WITH " + CATALOG + POPULARITY_CTE + ELIGIBLE_CTE + POPULAR_CTE + """,
hits AS (
  SELECT e.user_id, min(p.rank) AS r FROM eligible e
  LEFT JOIN holdout h ON h.user_id = e.user_id
  LEFT JOIN popular p ON p.user_id = h.user_id AND p.movie_id = h.movie_id
  GROUP BY e.user_id
),
ks AS (SELECT unnest([5, 10, 15, 20]) AS k)
SELECT 'popularity' AS model, CAST(ks.k AS INTEGER) AS k,
       avg(CASE WHEN r <= ks.k THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(CASE WHEN r <= ks.k THEN 1.0 / r ELSE 0.0 END) AS mrr,
       avg(CASE WHEN r <= ks.k THEN 1.0 / log2(r + 1) ELSE 0.0 END) AS ndcg
FROM ks LEFT JOIN hits ON true GROUP BY ks.k""")

LATEST_TRUTH = "WITH " + CLEAN_RATINGS + """
SELECT user_id, movie_id FROM (
  SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC) AS rn
  FROM clean_ratings) WHERE rn = 1"""

_RANKING_PER_USER = "WITH " + CATALOG + POPULARITY_CTE + """,
truth AS (
  SELECT user_id, movie_id FROM (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC) AS rn
    FROM clean_ratings) WHERE rn = 1
),
head AS (SELECT movie_id, position + 1 AS p FROM popularity WHERE position < 20),
per_user AS (
  SELECT t.user_id,
         coalesce((SELECT count(*) FROM head WHERE head.movie_id = t.movie_id), 0) / 20.0 AS precision,
         CAST(coalesce((SELECT count(*) FROM head WHERE head.movie_id = t.movie_id), 0) AS DOUBLE) AS recall,
         coalesce((SELECT sum(1.0 / log2(p + 1)) FROM head WHERE head.movie_id = t.movie_id), 0.0) AS ndcg
  FROM truth t
)"""

RANKING_METRICS_PER_USER = _RANKING_PER_USER + " SELECT user_id, precision, recall, ndcg FROM per_user"

RANKING_REPORT = _RANKING_PER_USER + """
SELECT CAST(count(*) AS BIGINT) AS users, avg(precision) AS precision, avg(recall) AS recall, avg(ndcg) AS ndcg
FROM per_user"""

ALL = {
    "prepare_ratings": PREPARE_RATINGS,
    "prepare_movies": PREPARE_MOVIES,
    "prepare_tags": PREPARE_TAGS,
    "movie_catalog": MOVIE_CATALOG,
    "catalog_priors": CATALOG_PRIORS,
    "top_weighted_movies": TOP_WEIGHTED_MOVIES,
    "catalog_facets": CATALOG_FACETS,
    "catalog_filter": CATALOG_FILTER,
    "rank_strategies": RANK_STRATEGIES,
    "strategy_top_lists": STRATEGY_TOP_LISTS,
    "result_table": RESULT_TABLE,
    "explanation_reasons": EXPLANATION_REASONS,
    "popularity_rank": POPULARITY_RANK,
    "time_split": TIME_SPLIT,
    "eligible_users": ELIGIBLE_USERS,
    "evaluated_users": EVALUATED_USERS,
    "leave_last_out": LEAVE_LAST_OUT,
    "seed_items": SEED_ITEMS,
    "popular_recommendations": POPULAR_RECOMMENDATIONS,
    "popularity_metric_curves": POPULARITY_METRIC_CURVES,
    "latest_truth": LATEST_TRUTH,
    "ranking_metrics_per_user": RANKING_METRICS_PER_USER,
    "ranking_report": RANKING_REPORT,
}

_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in sorted(__import__(
    "cinerank.functions.stopwords", fromlist=["ENGLISH_STOP_WORDS"]).ENGLISH_STOP_WORDS)) + "]"

LEXICAL_CTE = CLEAN_MOVIES + """,
lex_docs AS (
  SELECT movie_id,
         lower(regexp_replace(title, '\\(\\d{4}\\)$', '') || ' ' || replace(coalesce(genres, 'Unknown'), '|', ' ')) AS doc
  FROM clean_movies
),
lex_toks AS (
  SELECT movie_id,
         list_filter(regexp_extract_all(doc, '[\\p{L}\\p{N}_]{2,}'), lambda t: NOT list_contains(""" + _STOP_LIST + """, t)) AS toks
  FROM lex_docs
),
lex_terms AS (
  SELECT movie_id, unnest(toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS term
  FROM lex_toks
),
lex_tf AS (SELECT movie_id, term, count(*) AS tf FROM lex_terms GROUP BY movie_id, term),
lex_df AS (SELECT term, count(*) AS df FROM lex_tf GROUP BY term HAVING count(*) >= 2),
lex_n AS (SELECT count(*) AS n FROM clean_movies),
lex_raw AS (
  SELECT t.movie_id, t.term, t.tf * (ln((1.0 + n) / (1.0 + d.df)) + 1.0) AS w
  FROM lex_tf t JOIN lex_df d USING (term), lex_n
),
lex_weights AS (
  SELECT movie_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS weight FROM lex_raw
),
lex_dots AS (
  SELECT a.movie_id AS seed_id, b.movie_id, sum(a.weight * b.weight) AS score
  FROM lex_weights a JOIN lex_weights b USING (term)
  WHERE a.movie_id <> b.movie_id GROUP BY a.movie_id, b.movie_id
),
lex_neighbors AS (
  SELECT * FROM (
    SELECT s.movie_id AS seed_id, m.movie_id, round(coalesce(d.score, 0.0), 6) AS score,
           CAST(row_number() OVER (PARTITION BY s.movie_id
                                   ORDER BY round(coalesce(d.score, 0.0), 6) DESC, m.movie_id) AS INTEGER) AS rank
    FROM clean_movies s CROSS JOIN clean_movies m
    LEFT JOIN lex_dots d ON d.seed_id = s.movie_id AND d.movie_id = m.movie_id
    WHERE s.movie_id <> m.movie_id)
  WHERE rank <= 299
)"""

LEXICAL_TFIDF_WEIGHTS = "WITH " + LEXICAL_CTE + " SELECT movie_id, term, weight FROM lex_weights"

LEXICAL_NEIGHBORS = "WITH " + LEXICAL_CTE + " SELECT seed_id, movie_id, score, rank FROM lex_neighbors"

_LEXICAL_LISTS = "WITH " + CLEAN_RATINGS + "," + LEXICAL_CTE + ELIGIBLE_CTE + """,
seeds AS (
  SELECT user_id, seed_id FROM (
    SELECT user_id, movie_id AS seed_id,
           row_number() OVER (PARTITION BY user_id ORDER BY (rating >= 4.0) DESC, ts DESC, movie_id DESC) AS rn
    FROM split WHERE role = 'history')
  WHERE rn = 1 AND seed_id IN (SELECT movie_id FROM clean_movies)
),
lexical AS (
  SELECT * FROM (
    SELECT s.user_id, n.movie_id,
           CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY n.rank) AS INTEGER) AS rank
    FROM seeds s JOIN lex_neighbors n ON n.seed_id = s.seed_id
    WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = s.user_id AND h.movie_id = n.movie_id))
  WHERE rank <= 20
)"""

LEXICAL_SEEDED_RECOMMENDATIONS = _LEXICAL_LISTS + " SELECT user_id, rank, movie_id FROM lexical"

LEXICAL_METRIC_CURVES = _LEXICAL_LISTS + """,
hits AS (
  SELECT e.user_id, min(p.rank) AS r FROM eligible e
  LEFT JOIN holdout h ON h.user_id = e.user_id
  LEFT JOIN lexical p ON p.user_id = h.user_id AND p.movie_id = h.movie_id
  GROUP BY e.user_id
),
ks AS (SELECT unnest([5, 10, 15, 20]) AS k)
SELECT 'lexical' AS model, CAST(ks.k AS INTEGER) AS k,
       avg(CASE WHEN r <= ks.k THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(CASE WHEN r <= ks.k THEN 1.0 / r ELSE 0.0 END) AS mrr,
       avg(CASE WHEN r <= ks.k THEN 1.0 / log2(r + 1) ELSE 0.0 END) AS ndcg
FROM ks LEFT JOIN hits ON true GROUP BY ks.k"""

ALL.update({
    "lexical_seeded_recommendations": LEXICAL_SEEDED_RECOMMENDATIONS,
    "lexical_metric_curves": LEXICAL_METRIC_CURVES,
})

_SPARK_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in __import__(
    "cinerank.functions.stopwords", fromlist=["SPARK_ENGLISH_STOP_WORDS"]).SPARK_ENGLISH_STOP_WORDS) + "]"

CONTENT_CTE = CLEAN_MOVIES + """,
clean_tags AS (
  SELECT movie_id, tag FROM movie_tags
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL AND ts IS NOT NULL
),
content_parts AS (
  SELECT movie_id, title || ' ' || replace(coalesce(genres, ''), '|', ' ') AS text FROM clean_movies
  UNION ALL
  SELECT t.movie_id, t.tag FROM clean_tags t SEMI JOIN clean_movies m ON t.movie_id = m.movie_id
),
content_tokens AS (
  SELECT movie_id, unnest(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS term FROM content_parts
),
content_tf AS (
  SELECT movie_id, term, count(*) AS tf FROM content_tokens
  WHERE term <> '' AND NOT list_contains(""" + _SPARK_STOP_LIST + """, term)
  GROUP BY movie_id, term
),
content_df AS (SELECT term, count(*) AS df FROM content_tf GROUP BY term),
content_n AS (SELECT count(*) AS n FROM clean_movies),
content_features AS (
  SELECT movie_id, term, CAST(tf AS BIGINT) AS tf, tf * ln((n + 1.0) / (df + 1.0)) AS weight
  FROM content_tf JOIN content_df USING (term), content_n
)"""

BUILD_CONTENT_FEATURES = "WITH " + CONTENT_CTE + " SELECT movie_id, term, tf, weight FROM content_features"

USER_CONTENT_PROFILES = "WITH " + CLEAN_RATINGS + "," + CONTENT_CTE + """
SELECT r.user_id, f.term, sum(f.weight) AS weight
FROM clean_ratings r JOIN content_features f ON f.movie_id = r.movie_id
WHERE r.rating >= 4.0
GROUP BY r.user_id, f.term"""

ALL.update({
})

ALSO_LIKED = "WITH " + CLEAN_RATINGS + "," + CLEAN_MOVIES + """,
liked AS (SELECT DISTINCT user_id, movie_id FROM clean_ratings SEMI JOIN clean_movies USING (movie_id) WHERE rating >= 4.0),
fans AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY movie_id),
together AS (
  SELECT a.movie_id AS seed_id, b.movie_id, count(*) AS common
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY a.movie_id, b.movie_id
),
scored AS (
  SELECT t.*, common / sqrt(s.n * c.n) AS score
  FROM together t JOIN fans s ON s.movie_id = t.seed_id JOIN fans c ON c.movie_id = t.movie_id
)
SELECT seed_id, CAST(rank AS INTEGER) AS rank, movie_id, common, score FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, movie_id) AS rank FROM scored)
WHERE rank <= 20"""

_WHOLE = "CASE WHEN regexp_full_match(trim({0}, E' \\t\\n\\r'), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}, E' \\t\\n\\r') AS BIGINT) END"

CHECK_LEGACY_EXPORT = """
WITH chars AS (
  SELECT line_id, file, line, unnest(range(1, octet_length(line) + 1)) AS i FROM legacy_lines
),
decoded AS (
  SELECT line_id, any_value(file) AS file, string_agg(chr(CAST('0x' || substr(hex(line), 2 * i - 1, 2) AS INTEGER)), '' ORDER BY i) AS raw
  FROM chars GROUP BY line_id
),
split AS (
  SELECT line_id, file, string_split(CASE WHEN raw LIKE E'%\\r' THEN left(raw, -1) ELSE raw END, '::') AS f
  FROM decoded WHERE raw NOT IN ('', E'\\r')
),
m AS (SELECT *, """ + _WHOLE.format("f[1]") + """ AS movie FROM split WHERE file = 'movies.dat' AND len(f) = 3),
u AS (SELECT *, """ + _WHOLE.format("f[1]") + """ AS viewer FROM split WHERE file = 'users.dat' AND len(f) = 5),
r AS (SELECT *, """ + _WHOLE.format("f[1]") + " AS viewer, " + _WHOLE.format("f[2]") + """ AS movie
      FROM split WHERE file = 'ratings.dat' AND len(f) = 4),
rules AS (
  SELECT line_id, file, 'fields' AS rule FROM split
  WHERE len(f) <> CASE file WHEN 'movies.dat' THEN 3 WHEN 'users.dat' THEN 5 ELSE 4 END
  UNION ALL SELECT line_id, file, 'id' FROM m WHERE movie IS NULL
  UNION ALL SELECT line_id, file, 'id' FROM u WHERE viewer IS NULL
  UNION ALL SELECT line_id, file, 'id' FROM r WHERE viewer IS NULL OR movie IS NULL
  UNION ALL SELECT line_id, file, 'year' FROM m WHERE NOT regexp_matches(f[2], '\\([0-9]{4}\\)\\s*$')
  UNION ALL SELECT line_id, file, 'genres' FROM m WHERE NOT list_has_all(
    string_split('Action|Adventure|Animation|Children''s|Comedy|Crime|Documentary|Drama|Fantasy|Film-Noir|Horror|Musical|Mystery|Romance|Sci-Fi|Thriller|War|Western', '|'),
    string_split(f[3], '|'))
  UNION ALL SELECT line_id, file, 'gender' FROM u WHERE f[2] NOT IN ('M', 'F')
  UNION ALL SELECT line_id, file, 'age' FROM u WHERE coalesce(""" + _WHOLE.format("f[3]") + """, -1) NOT IN (1, 18, 25, 35, 45, 50, 56)
  UNION ALL SELECT line_id, file, 'occupation' FROM u WHERE coalesce(""" + _WHOLE.format("f[4]") + """, -1) NOT BETWEEN 0 AND 20
  UNION ALL SELECT line_id, file, 'few_ratings' FROM u
  WHERE viewer IS NOT NULL AND (SELECT count(*) FROM r WHERE r.viewer = u.viewer) < 20
  UNION ALL SELECT line_id, file, 'rating' FROM r WHERE coalesce(TRY_CAST(trim(f[3]) AS DOUBLE), 0) NOT IN (1, 2, 3, 4, 5)
  UNION ALL SELECT line_id, file, 'time' FROM r WHERE """ + _WHOLE.format("f[4]") + """ IS NULL
  UNION ALL SELECT line_id, file, 'unknown_user' FROM r WHERE viewer NOT IN (SELECT viewer FROM u WHERE viewer IS NOT NULL)
  UNION ALL SELECT line_id, file, 'unknown_movie' FROM r WHERE movie NOT IN (SELECT movie FROM m WHERE movie IS NOT NULL)
)
SELECT line_id, file, rule FROM rules"""

ALL |= {"check_legacy_export": CHECK_LEGACY_EXPORT}
