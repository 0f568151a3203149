"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes the same rows as the job of the same name in
:mod:`opinio.plans.queries`, written independently as plain SQL over the
tables registered as views under their own names. The test suite runs both
and compares them; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from opinio.functions.text import ENGLISH_STOP_WORDS

# Text normalisation as training does it: split on single blanks, lower-case,
# runs of characters other than a-z and '-' become one blank, '-' becomes a
# blank, pieces trimmed, empty pieces dropped, rest joined by one blank.
_CLEAN = (
    "array_to_string(list_filter(list_transform(string_split({x}, ' '), "
    "lambda w: trim(replace(regexp_replace(lower(w), '[^a-z\\-]+', ' ', 'g'), '-', ' '))), "
    "lambda w: w <> ''), ' ')"
)


def _clean(expr: str) -> str:
    return _CLEAN.format(x=expr)


# Sentiment labels numbered in load order, 'oot' last, names unique ignoring case.
_SENTIMENTS = """
sent_entries AS (
  SELECT pos::BIGINT AS product_id, unnest(sentiments) AS name, generate_subscripts(sentiments, 1) AS i, 0 AS last
  FROM product_catalog
  UNION ALL SELECT NULL, 'oot', 0, 1
), sent AS (
  SELECT row_number() OVER (ORDER BY last, product_id, i)::BIGINT AS id, product_id, name
  FROM sent_entries
  QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY last, product_id, i) = 1
)"""

# Stored scores with article, source, product and sentiment.
_AWS = _SENTIMENTS + """, sd AS (
  SELECT s.id AS sentiment_id, s.name AS sentiment, p.name AS product FROM sent s
  LEFT JOIN product_catalog p ON p.pos = s.product_id
), aws AS (
  SELECT x.id AS score_id, x.article_id, x.sentiment_id, m.name AS media, sd.product, sd.sentiment,
         a.published_at, x.confident_score_raw AS raw, x.confident_score_scaled AS scaled,
         CASE WHEN starts_with(sd.sentiment, 'pos_') THEN 'pos' WHEN starts_with(sd.sentiment, 'neg_') THEN 'neg' END
           AS polarity
  FROM article_sentiment x JOIN article a ON a.id = x.article_id
  LEFT JOIN media m ON m.id = a.media_id LEFT JOIN sd ON sd.sentiment_id = x.sentiment_id
), counted AS (
  SELECT * FROM aws WHERE product IS NOT NULL AND published_at IS NOT NULL AND lower(scaled::VARCHAR) NOT LIKE '%nan%'
  QUALIFY row_number() OVER (PARTITION BY article_id, sentiment_id ORDER BY score_id) = 1
)"""

_SIGNED = "CASE WHEN polarity = 'pos' THEN scaled WHEN polarity = 'neg' THEN -scaled END"

# Labelled posts cleaned and routed to classifiers; 'oot' goes to every one.
_CORPUS = _SENTIMENTS + """, routes AS (
  SELECT s.name AS label, lower(p.name) AS classifier FROM sent s JOIN product_catalog p ON p.pos = s.product_id
  UNION ALL SELECT 'oot', lower(name) FROM product_catalog
), posts AS (
  SELECT post_id, split, sentiment AS label, """ + _clean("coalesce(content, '')") + """ AS clean FROM labelled_post
), corpus AS (
  SELECT r.classifier, p.post_id, p.split, p.label, p.clean FROM posts p JOIN routes r ON r.label = p.label
  WHERE p.clean <> ''
), docs AS (
  SELECT classifier, post_id, regexp_extract_all(clean, '[a-z]{2,}') AS t FROM corpus WHERE split = 'train'
), grams AS (
  SELECT classifier, post_id, unnest(t) AS term FROM docs
  UNION ALL
  SELECT classifier, post_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM docs
  UNION ALL
  SELECT classifier, post_id,
         unnest(list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2]))
  FROM docs
), tf AS (
  SELECT classifier, post_id, term, count(*) AS tf FROM grams GROUP BY ALL
), vocab AS (
  SELECT classifier, term, count(*) AS df FROM tf GROUP BY ALL HAVING count(*) >= 3
), sizes AS (
  SELECT classifier, count(DISTINCT post_id) AS n FROM corpus WHERE split = 'train' GROUP BY ALL
), idf AS (
  SELECT v.classifier, v.term, v.df, ln((1 + s.n) / (1 + v.df)) + 1 AS idf FROM vocab v JOIN sizes s USING (classifier)
)"""

SCAN_BACKLOG_SQL = "SELECT id, content, media_id FROM article WHERE is_analyzed = false"

BACKLOG_LIMIT_SQL = SCAN_BACKLOG_SQL + " ORDER BY id LIMIT 100"

BACKLOG_BY_MEDIA_SQL = """
SELECT a.media_id, m.name, count(*) AS n, min(a.published_at) AS oldest, max(a.published_at) AS newest
FROM article a LEFT JOIN media m ON m.id = a.media_id WHERE a.is_analyzed = false GROUP BY a.media_id, m.name"""

COUNT_BY_MEDIA_SQL = """
SELECT m.id AS media_id, m.name, count(a.id) AS n FROM media m LEFT JOIN article a ON a.media_id = m.id
GROUP BY m.id, m.name"""

LOAD_PRODUCT_CATALOG_SQL = """
SELECT pos::BIGINT AS id, name, nullif(website_url, '') AS website_url, nullif(logo_url, '') AS logo_url, description
FROM product_catalog p
WHERE NOT EXISTS (SELECT 1 FROM product_catalog q WHERE lower(q.name) = lower(p.name) AND q.pos < p.pos)"""

LOAD_SENTIMENT_CATALOG_SQL = "WITH " + _SENTIMENTS + " SELECT id, product_id, name FROM sent"

SENTIMENT_PARTS_SQL = "WITH " + _SENTIMENTS + """
SELECT id, name,
  CASE WHEN strpos(name, '_') > 0 THEN split_part(name, '_', 1) END AS polarity,
  CASE WHEN strpos(name, '_') > 0 THEN substr(name, strpos(name, '_') + 1) END AS product_key
FROM sent"""

LOAD_MEDIA_CATALOG_SQL = """
SELECT id, name, website_url, nullif(logo_url, '') AS logo_url,
       coalesce(last_scraped_at, TIMESTAMPTZ '1970-01-02 00:00:01+00') AS last_scraped_at
FROM media m WHERE NOT EXISTS (SELECT 1 FROM media q WHERE lower(q.name) = lower(m.name) AND q.id < m.id)"""

CLEAN_TEXT_SQL = "SELECT id, " + _clean("content") + " AS clean FROM article"

ARTICLE_WITH_SENTIMENT_SQL = "WITH " + _AWS + """
SELECT score_id, article_id, media, product, sentiment, published_at, raw, scaled FROM aws"""

SENTIMENT_TIMESERIES_SQL = "WITH " + _AWS + """
SELECT product, date_trunc('day', published_at) AS period_start,
  count(*) FILTER (WHERE polarity = 'pos') AS n_pos, count(*) FILTER (WHERE polarity = 'neg') AS n_neg,
  count(*) FILTER (WHERE polarity = 'pos') - count(*) FILTER (WHERE polarity = 'neg') AS net,
  coalesce(sum(""" + _SIGNED + """), 0) AS net_score,
  coalesce(sum(""" + _SIGNED + """), 0) / nullif(count(*) FILTER (WHERE polarity IN ('pos', 'neg')), 0) AS avg_score
FROM counted GROUP BY ALL"""

SENTIMENT_ROLLUP_SQL = SENTIMENT_TIMESERIES_SQL.replace("date_trunc('day', published_at)",
                                                        "date_trunc('month', published_at)")

CONFIDENCE_SHARE_SQL = "WITH " + _AWS + """, once AS (
  SELECT * FROM aws WHERE lower(scaled::VARCHAR) NOT LIKE '%nan%'
  QUALIFY row_number() OVER (PARTITION BY article_id, sentiment_id ORDER BY score_id) = 1
)
SELECT product, sentiment, count(*) AS n, avg(CASE WHEN scaled > 0.6 THEN 1.0 ELSE 0.0 END) AS share
FROM once GROUP BY ALL"""

MEDIA_SENTIMENT_MONTHLY_SQL = "WITH " + _AWS + """
SELECT media, product, date_trunc('month', published_at)::DATE AS month,
  count(*) FILTER (WHERE polarity = 'pos') AS n_pos, count(*) FILTER (WHERE polarity = 'neg') AS n_neg,
  avg(""" + _SIGNED + """) AS avg_signed
FROM counted WHERE media IS NOT NULL GROUP BY ALL"""

TOP_NEGATIVE_THREADS_SQL = "WITH " + _AWS + """, per_url AS (
  SELECT c.product, a.url, count(*) AS n_neg FROM counted c JOIN article a ON a.id = c.article_id
  WHERE c.polarity = 'neg' GROUP BY ALL
)
SELECT product, rank::INTEGER AS rank, url, n_neg FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY n_neg DESC, url) AS rank FROM per_url
) WHERE rank <= 10"""

THREAD_ACTIVITY_SQL = """
SELECT url, count(*) AS n_posts, count(DISTINCT content) AS n_texts, min(published_at) AS first_post,
       max(published_at) AS last_post, list_sort(list(DISTINCT media_id)) AS media_ids
FROM article GROUP BY url"""

DUPLICATE_POSTS_REPORT_SQL = """
SELECT min(id) AS first_id, count(*) AS n, count(DISTINCT media_id) AS n_media, count(DISTINCT url) AS n_urls
FROM article WHERE content IS NOT NULL AND length(content) >= 20 GROUP BY content HAVING count(*) >= 2"""

DISTINCT_LABELS_SQL = """
SELECT article_id, list_sort(list(DISTINCT sentiment_id)) AS sentiment_ids, count(*) AS n_rows
FROM article_sentiment GROUP BY article_id"""

_MENTIONS = """
words AS (SELECT id, media_id, published_at, unnest(string_split(""" + _clean("content") + """, ' ')) AS word
          FROM article WHERE content IS NOT NULL),
aliases AS (SELECT name AS product, unnest(aliases) AS alias FROM product_catalog),
mentions AS (SELECT DISTINCT w.id, w.media_id, w.published_at, a.product FROM words w JOIN aliases a ON w.word = a.alias)"""

MENTION_DETECTION_SQL = "WITH " + _MENTIONS + " SELECT id, product FROM mentions"

PRODUCT_MENTIONS_DAILY_SQL = "WITH " + _MENTIONS + """
SELECT product, published_at::DATE AS day, count(DISTINCT id) AS n_articles, count(DISTINCT media_id) AS n_media
FROM mentions WHERE published_at IS NOT NULL GROUP BY ALL"""

TWEET_MENTIONS_DAILY_SQL = """
WITH once AS (
  SELECT DISTINCT ON (id_str) id_str, t."user".screen_name AS screen_name, text, created_at, retweet_count
  FROM tweet t
  ORDER BY id_str, t."user".screen_name NULLS FIRST, text NULLS FIRST, created_at NULLS FIRST,
           retweet_count NULLS FIRST, favorite_count NULLS FIRST
), days AS (
  SELECT *, timezone('UTC', strptime(created_at, '%a %b %d %H:%M:%S %z %Y'))::DATE AS day FROM once
), words AS (
  SELECT DISTINCT d.id_str, d.day, d.screen_name, d.retweet_count, w.word
  FROM days d, unnest(string_split(""" + _clean("d.text") + """, ' ')) AS w(word)
), aliases AS (SELECT name AS product, unnest(aliases) AS alias FROM product_catalog),
hits AS (SELECT DISTINCT w.id_str, w.day, w.screen_name, w.retweet_count, a.product
         FROM words w JOIN aliases a ON w.word = a.alias)
SELECT product, day, count(*) AS n_tweets, count(DISTINCT screen_name) AS n_authors,
       coalesce(sum(retweet_count), 0) AS retweets
FROM hits GROUP BY ALL"""

FK_ORPHANS_SQL = "WITH " + _SENTIMENTS + """
SELECT 'article.media_id' AS fk, id AS child_id, media_id AS missing_id FROM article
WHERE media_id IS NOT NULL AND media_id NOT IN (SELECT id FROM media WHERE id IS NOT NULL)
UNION ALL
SELECT 'article_sentiment.article_id', id, article_id FROM article_sentiment
WHERE article_id IS NOT NULL AND article_id NOT IN (SELECT id FROM article WHERE id IS NOT NULL)
UNION ALL
SELECT 'article_sentiment.sentiment_id', id, sentiment_id FROM article_sentiment
WHERE sentiment_id IS NOT NULL AND sentiment_id NOT IN (SELECT id FROM sent)"""

UNIQUE_VIOLATIONS_SQL = """
WITH k AS (
  SELECT 'media.name' AS constraint_name, lower(name) AS value FROM media
  UNION ALL SELECT 'media.website_url', lower(website_url) FROM media
  UNION ALL SELECT 'media.logo_url', lower(logo_url) FROM media
  UNION ALL SELECT 'product.name', lower(name) FROM product_catalog
  UNION ALL SELECT 'article_sentiment.article_sentiment', article_id::VARCHAR || ',' || sentiment_id::VARCHAR
  FROM article_sentiment
)
SELECT constraint_name, value, count(*) AS n FROM k WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

NOT_NULL_VIOLATIONS_SQL = """
SELECT 'media' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n FROM media
UNION ALL SELECT 'media', 'name', count(*) FILTER (WHERE name IS NULL) FROM media
UNION ALL SELECT 'media', 'website_url', count(*) FILTER (WHERE website_url IS NULL) FROM media
UNION ALL SELECT 'media', 'logo_url', count(*) FILTER (WHERE logo_url IS NULL) FROM media
UNION ALL SELECT 'article', 'id', count(*) FILTER (WHERE id IS NULL) FROM article
UNION ALL SELECT 'article', 'media_id', count(*) FILTER (WHERE media_id IS NULL) FROM article
UNION ALL SELECT 'article', 'content', count(*) FILTER (WHERE content IS NULL) FROM article
UNION ALL SELECT 'article', 'url', count(*) FILTER (WHERE url IS NULL) FROM article
UNION ALL SELECT 'article_sentiment', 'id', count(*) FILTER (WHERE id IS NULL) FROM article_sentiment
UNION ALL SELECT 'article_sentiment', 'article_id', count(*) FILTER (WHERE article_id IS NULL) FROM article_sentiment
UNION ALL SELECT 'article_sentiment', 'sentiment_id', count(*) FILTER (WHERE sentiment_id IS NULL)
FROM article_sentiment"""

LENGTH_VIOLATIONS_SQL = """
SELECT 'media' AS table_name, 'name' AS column_name, id, length(name)::INTEGER AS length FROM media
WHERE length(name) > 255
UNION ALL SELECT 'media', 'website_url', id, length(website_url)::INTEGER FROM media WHERE length(website_url) > 255
UNION ALL SELECT 'media', 'logo_url', id, length(logo_url)::INTEGER FROM media WHERE length(logo_url) > 255
UNION ALL SELECT 'article', 'url', id, length(url)::INTEGER FROM article WHERE length(url) > 255"""

CASCADE_DELETE_SQL = """
WITH gone AS (SELECT max(id) AS id FROM media),
deleted AS (SELECT id FROM article WHERE media_id IN (SELECT id FROM gone))
SELECT 'media' AS table_name, id FROM media WHERE id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'article', id FROM article WHERE media_id IS NULL OR media_id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'article_sentiment', id FROM article_sentiment
WHERE article_id IS NULL OR article_id NOT IN (SELECT id FROM deleted)"""

FIRST_WINS_DEDUPE_SQL = """
SELECT first(id ORDER BY inserted_at, id) AS id, count(*) - 1 AS dropped FROM article
GROUP BY url, content, published_at"""

APPLY_DEFAULTS_SQL = """
SELECT id, coalesce(is_analyzed, false) AS is_analyzed,
       coalesce(inserted_at, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS inserted_at
FROM article"""

SURROGATE_IDS_SQL = """
SELECT seq, (SELECT max(id) FROM article) + row_number() OVER (ORDER BY seq) AS new_id FROM scraped_item
WHERE content IS NOT NULL AND published_at IS NOT NULL"""

VALIDATE_SCRAPED_ITEMS_SQL = """
SELECT seq, CASE WHEN content IS NULL THEN 'missing content'
                 WHEN published_at IS NULL THEN 'missing published_at' END AS reject_reason
FROM scraped_item"""

_MARKS = """marks AS (
  SELECT id AS media_id, timezone('UTC', coalesce(last_scraped_at, TIMESTAMPTZ '1970-01-02 00:00:01+00')) AS mark
  FROM media
)"""

LATE_ITEMS_REPORT_SQL = "WITH " + _MARKS + """
SELECT s.seq, s.media_id, s.published_at, m.mark, (epoch(m.mark) - epoch(s.published_at))::BIGINT AS lag_seconds
FROM scraped_item s JOIN marks m ON m.media_id = s.media_id
WHERE s.content IS NOT NULL AND s.published_at IS NOT NULL AND s.published_at <= m.mark"""

INGEST_SCRAPED_ITEMS_SQL = "WITH " + _MARKS + """, fresh AS (
  SELECT s.* FROM scraped_item s JOIN marks m ON m.media_id = s.media_id
  WHERE s.content IS NOT NULL AND s.published_at IS NOT NULL AND s.url IS NOT NULL AND s.published_at > m.mark
), first AS (
  SELECT min(seq) AS seq, media_id, url, content, published_at FROM fresh GROUP BY media_id, url, content, published_at
)
SELECT seq, media_id, url, content, published_at, false AS is_analyzed FROM first f
WHERE NOT EXISTS (SELECT 1 FROM article a WHERE a.media_id = f.media_id AND a.url = f.url
                  AND a.content = f.content AND a.published_at = f.published_at)"""

FLATTEN_TWEETS_SQL = """
SELECT id_str AS id, t."user".screen_name AS screen_name, t."user".utc_offset AS utc_offset,
       t."user".description AS description, t."user".location AS location, created_at, text,
       retweet_count, favorite_count
FROM tweet t"""

TRAINING_CORPUS_SQL = "WITH " + _CORPUS + " SELECT classifier, post_id, split, label, clean FROM corpus"

LABEL_DISTRIBUTION_SQL = "WITH " + _CORPUS + " SELECT classifier, split, label, count(*) AS n FROM corpus GROUP BY ALL"

TERM_FREQUENCY_SQL = "WITH " + _CORPUS + " SELECT classifier, post_id, term, tf FROM tf"

DOCUMENT_FREQUENCY_SQL = "WITH " + _CORPUS + " SELECT classifier, term, df FROM vocab"

IDF_TABLE_SQL = "WITH " + _CORPUS + " SELECT classifier, term, df, idf FROM idf"

TFIDF_FEATURES_SQL = "WITH " + _CORPUS + """, raw AS (
  SELECT t.classifier, t.post_id, t.term, t.tf * i.idf AS raw FROM tf t JOIN idf i USING (classifier, term)
)
SELECT classifier, post_id, term,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY classifier, post_id)) AS weight
FROM raw"""

VOCABULARY_INDEX_SQL = "WITH " + _CORPUS + """
SELECT classifier, term, (row_number() OVER (PARTITION BY classifier ORDER BY term) - 1)::INTEGER AS idx FROM vocab"""

SORTED_CLASSES_SQL = "WITH " + _CORPUS + """
SELECT classifier, label, (row_number() OVER (PARTITION BY classifier ORDER BY label) - 1)::INTEGER AS ord
FROM (SELECT DISTINCT classifier, label FROM corpus WHERE split = 'train')"""

# The fixed centroid model: per classifier, label and vocabulary phrase, the
# label's mean tf-idf minus the corpus mean, rounded to 6 places.
_CENTROID = _CORPUS + """, w AS (
  SELECT t.classifier, t.post_id, t.term,
         t.tf * i.idf / sqrt(sum((t.tf * i.idf) * (t.tf * i.idf)) OVER (PARTITION BY t.classifier, t.post_id)) AS weight
  FROM tf t JOIN idf i USING (classifier, term)
), train AS (
  SELECT classifier, post_id, label FROM corpus WHERE split = 'train'
), nl AS (SELECT classifier, label, count(*) AS n_l FROM train GROUP BY ALL),
nc AS (SELECT classifier, count(*) AS n_c FROM train GROUP BY ALL),
sl AS (SELECT w.classifier, tr.label, w.term, sum(w.weight) AS s_l FROM w
       JOIN train tr ON tr.classifier = w.classifier AND tr.post_id = w.post_id GROUP BY ALL),
sc AS (SELECT classifier, term, sum(weight) AS s_c FROM w GROUP BY ALL),
cw AS (
  SELECT v.classifier, nl.label, v.term,
         round(coalesce(sl.s_l, 0) / nl.n_l - coalesce(sc.s_c, 0) / nc.n_c, 6) AS weight
  FROM vocab v JOIN nl ON nl.classifier = v.classifier JOIN nc ON nc.classifier = v.classifier
  LEFT JOIN sl ON sl.classifier = v.classifier AND sl.label = nl.label AND sl.term = v.term
  LEFT JOIN sc ON sc.classifier = v.classifier AND sc.term = v.term
), labels AS (SELECT DISTINCT classifier, label FROM train)"""

CENTROID_WEIGHTS_SQL = "WITH " + _CENTROID + " SELECT classifier, label, term, weight FROM cw"


def _phrases(docs: str, key: str) -> str:
    """CTEs ``<docs>_grams`` and ``<docs>_tf`` for a CTE ``docs(key..., t)`` of token lists."""
    return f""", {docs}_grams AS (
  SELECT {key}, unnest(t) AS term FROM {docs}
  UNION ALL SELECT {key}, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM {docs}
  UNION ALL SELECT {key}, unnest(list_transform(range(1, len(t) - 1),
                                lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2])) FROM {docs}
), {docs}_tf AS (SELECT {key}, term, count(*) AS tf FROM {docs}_grams GROUP BY ALL)"""


# Centroid scores of every article with content for every label of every classifier.
_ARTICLE_SCORES = _CENTROID + """, adocs AS (
  SELECT id, regexp_extract_all(""" + _clean("content") + """, '[a-z]{2,}') AS t FROM article
  WHERE content IS NOT NULL
)""" + _phrases("adocs", "id") + """, araw AS (
  SELECT a.id, i.classifier, a.term, a.tf * i.idf AS raw FROM adocs_tf a JOIN idf i USING (term)
), afeat AS (
  SELECT id, classifier, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id, classifier)) AS weight FROM araw
), dots AS (
  SELECT f.id, f.classifier, c.label, sum(f.weight * c.weight) AS s
  FROM afeat f JOIN cw c ON c.classifier = f.classifier AND c.term = f.term GROUP BY ALL
), scores AS (
  SELECT d.id, l.classifier, l.label, coalesce(x.s, 0) AS score
  FROM adocs d CROSS JOIN labels l
  LEFT JOIN dots x ON x.id = d.id AND x.classifier = l.classifier AND x.label = l.label
), cpos AS (SELECT lower(name) AS classifier, min(pos) AS cpos FROM product_catalog GROUP BY ALL),
best AS (
  SELECT s.id, s.label, s.score FROM scores s JOIN cpos USING (classifier)
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.score DESC, cpos.cpos, s.label) = 1
)"""

DECISION_SCORES_SQL = "WITH " + _ARTICLE_SCORES + " SELECT id, classifier, label, score FROM scores"

BEST_LABEL_SQL = "WITH " + _ARTICLE_SCORES + " SELECT id, label, score AS confident_score FROM best"

LABEL_TO_SENTIMENT_SQL = "WITH " + _ARTICLE_SCORES + """
SELECT b.id, b.label, s.id AS sentiment_id FROM best b JOIN sent s ON s.name = b.label"""

# Held-out posts scored by their own classifier's centroid model.
_TEST_PREDICTIONS = _CENTROID + """, tdocs AS (
  SELECT classifier, post_id, label AS true_label, regexp_extract_all(clean, '[a-z]{2,}') AS t
  FROM corpus WHERE split = 'test'
)""" + _phrases("tdocs", "classifier, post_id") + """, traw AS (
  SELECT a.classifier, a.post_id, a.term, a.tf * i.idf AS raw FROM tdocs_tf a JOIN idf i USING (classifier, term)
), tfeat AS (
  SELECT classifier, post_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY classifier, post_id)) AS weight
  FROM traw
), tdots AS (
  SELECT f.classifier, f.post_id, c.label, sum(f.weight * c.weight) AS s
  FROM tfeat f JOIN cw c ON c.classifier = f.classifier AND c.term = f.term GROUP BY ALL
), tscores AS (
  SELECT d.classifier, d.post_id, d.true_label, l.label, coalesce(x.s, 0) AS score
  FROM tdocs d JOIN labels l ON l.classifier = d.classifier
  LEFT JOIN tdots x ON x.classifier = d.classifier AND x.post_id = d.post_id AND x.label = l.label
), pred AS (
  SELECT classifier, post_id, true_label, label AS pred_label, score FROM tscores
  QUALIFY row_number() OVER (PARTITION BY classifier, post_id ORDER BY score DESC, label) = 1
)"""

TEST_PREDICTIONS_SQL = "WITH " + _TEST_PREDICTIONS + """
SELECT classifier, post_id, true_label, pred_label, score FROM pred"""

MICRO_PRF_SQL = "WITH " + _TEST_PREDICTIONS + """, acc AS (
  SELECT classifier, count(*) AS n, avg(CASE WHEN true_label = pred_label THEN 1.0 ELSE 0.0 END) AS p
  FROM pred GROUP BY ALL
)
SELECT classifier, n, p AS precision, p AS recall, CASE WHEN p + p = 0 THEN NULL ELSE 2 * p * p / (p + p) END AS f1
FROM acc"""

_CONFUSION = _TEST_PREDICTIONS + """, lab AS (
  SELECT classifier, true_label AS label FROM pred UNION SELECT classifier, pred_label FROM pred
), cm AS (
  SELECT a.classifier, a.label AS true_label, b.label AS pred_label,
         (SELECT count(*) FROM pred p WHERE p.classifier = a.classifier AND p.true_label = a.label
                                        AND p.pred_label = b.label) AS n
  FROM lab a JOIN lab b ON a.classifier = b.classifier
)"""

CONFUSION_MATRIX_SQL = "WITH " + _CONFUSION + " SELECT classifier, true_label, pred_label, n FROM cm"

CONFUSION_NORMALISED_SQL = "WITH " + _CONFUSION + """
SELECT classifier, true_label, pred_label,
       n / nullif(sum(n) OVER (PARTITION BY classifier, true_label), 0) AS share FROM cm"""


SCORE_BACKLOG_CENTROID_SQL = "WITH " + _ARTICLE_SCORES + """, batch AS (
  SELECT b.id AS article_id, s.id AS sentiment_id, b.score AS confident_score_raw,
         least(abs(b.score), 1.0) AS confident_score_scaled
  FROM best b JOIN article a ON a.id = b.id JOIN sent s ON s.name = b.label WHERE a.is_analyzed = false
)"""

APPEND_ARTICLE_SENTIMENT_SQL = SCORE_BACKLOG_CENTROID_SQL + """
SELECT * FROM batch b WHERE NOT EXISTS (
  SELECT 1 FROM article_sentiment x WHERE x.article_id = b.article_id AND x.sentiment_id = b.sentiment_id)"""

MARK_ANALYSED_SQL = SCORE_BACKLOG_CENTROID_SQL + """, kept AS (
  SELECT * FROM batch b WHERE NOT EXISTS (
    SELECT 1 FROM article_sentiment x WHERE x.article_id = b.article_id AND x.sentiment_id = b.sentiment_id))
SELECT a.id, CASE WHEN k.article_id IS NOT NULL THEN true ELSE a.is_analyzed END AS is_analyzed
FROM article a LEFT JOIN kept k ON k.article_id = a.id"""

SCORE_BACKLOG_CENTROID_SQL += " SELECT * FROM batch"

BACKLOG_FILTERED_SQL = """
SELECT id, content, media_id FROM article
WHERE is_analyzed = false AND (media_id IS NULL OR media_id NOT IN (
  SELECT id FROM media WHERE lower(name) IN ('ops tavern', 'harbor forum')))"""

REMOVE_STOPWORDS_SQL = """
SELECT id, array_to_string(list_filter(list_filter(string_split(""" + _clean("content") + """, ' '), lambda w: w <> ''),
                                       lambda w: NOT list_contains([""" + ", ".join(
    f"'{w}'" for w in ENGLISH_STOP_WORDS) + """], w)), ' ') AS words
FROM article WHERE content IS NOT NULL"""

WORD_TOKENS_SQL = """
SELECT id, pos::INTEGER AS pos, token FROM (
  SELECT id, generate_subscripts(l, 1) AS pos, unnest(l) AS token
  FROM (SELECT id, regexp_extract_all(lower(content), '[\\p{L}\\p{N}_]{2,}') AS l FROM article
        WHERE content IS NOT NULL))"""


def reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    return {
        "scan_backlog": SCAN_BACKLOG_SQL,
        "backlog_limit": BACKLOG_LIMIT_SQL,
        "backlog_by_media": BACKLOG_BY_MEDIA_SQL,
        "count_by_media": COUNT_BY_MEDIA_SQL,
        "load_product_catalog": LOAD_PRODUCT_CATALOG_SQL,
        "load_sentiment_catalog": LOAD_SENTIMENT_CATALOG_SQL,
        "sentiment_parts": SENTIMENT_PARTS_SQL,
        "load_media_catalog": LOAD_MEDIA_CATALOG_SQL,
        "clean_text": CLEAN_TEXT_SQL,
        "article_with_sentiment": ARTICLE_WITH_SENTIMENT_SQL,
        "sentiment_timeseries": SENTIMENT_TIMESERIES_SQL,
        "sentiment_rollup": SENTIMENT_ROLLUP_SQL,
        "confidence_share": CONFIDENCE_SHARE_SQL,
        "media_sentiment_monthly": MEDIA_SENTIMENT_MONTHLY_SQL,
        "top_negative_threads": TOP_NEGATIVE_THREADS_SQL,
        "thread_activity": THREAD_ACTIVITY_SQL,
        "duplicate_posts_report": DUPLICATE_POSTS_REPORT_SQL,
        "distinct_labels": DISTINCT_LABELS_SQL,
        "mention_detection": MENTION_DETECTION_SQL,
        "product_mentions_daily": PRODUCT_MENTIONS_DAILY_SQL,
        "validate_scraped_items": VALIDATE_SCRAPED_ITEMS_SQL,
        "late_items_report": LATE_ITEMS_REPORT_SQL,
        "ingest_scraped_items": INGEST_SCRAPED_ITEMS_SQL,
        "stream_ingest_items": INGEST_SCRAPED_ITEMS_SQL,
        "stream_timeseries": SENTIMENT_TIMESERIES_SQL,
        "training_corpus": TRAINING_CORPUS_SQL,
        "label_distribution": LABEL_DISTRIBUTION_SQL,
        "term_frequency": TERM_FREQUENCY_SQL,
        "document_frequency": DOCUMENT_FREQUENCY_SQL,
        "idf_table": IDF_TABLE_SQL,
        "tfidf_features": TFIDF_FEATURES_SQL,
        "vocabulary_index": VOCABULARY_INDEX_SQL,
        "sorted_classes": SORTED_CLASSES_SQL,
        "centroid_weights": CENTROID_WEIGHTS_SQL,
        "decision_scores": DECISION_SCORES_SQL,
        "best_label": BEST_LABEL_SQL,
        "label_to_sentiment": LABEL_TO_SENTIMENT_SQL,
        "test_predictions": TEST_PREDICTIONS_SQL,
        "micro_prf": MICRO_PRF_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "confusion_normalised": CONFUSION_NORMALISED_SQL,
        "score_backlog_centroid": SCORE_BACKLOG_CENTROID_SQL,
        "append_article_sentiment": APPEND_ARTICLE_SENTIMENT_SQL,
        "stream_score_backlog": APPEND_ARTICLE_SENTIMENT_SQL,
        "mark_analysed": MARK_ANALYSED_SQL,
        "backlog_filtered": BACKLOG_FILTERED_SQL,
        "remove_stopwords": REMOVE_STOPWORDS_SQL,
        "word_tokens": WORD_TOKENS_SQL,
    }
