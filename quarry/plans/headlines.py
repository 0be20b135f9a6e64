"""News headlines: profiles, duplicate titles, term features and term counts.

Term extraction is the same everywhere: drop digit runs, lower-case, split at
every character that is not an ASCII letter, digit or underscore, drop empty
tokens and drop Spark's English stop words.  It runs as ``RegexTokenizer``
and ``StopWordsRemover`` stages (JVM-side, hash-set stop-word lookup).
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import strip
from quarry.functions.text import NON_WORD, drop_digits, english_stop_words, stop_words_sql_list
from quarry.operators.profile import null_profile
from quarry.operators.relational import (distinct_count_with_null, join_per_key,
                                         top_values)
from quarry.operators.split import keyed_split
from quarry.session import work_path
from quarry.sources.tables import read_table

VOCABULARY_SIZE = 262144


def headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "news_headlines")


def term_stages(input_col: str = "only_str", output_col: str = "terms"):
    return [RegexTokenizer(inputCol=input_col, outputCol="words", pattern=NON_WORD, gaps=True,
                           minTokenLength=1, toLowercase=True),
            StopWordsRemover(inputCol="words", outputCol=output_col,
                             stopWords=list(english_stop_words()), caseSensitive=False)]


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms`` for rows with a non-NULL title (others are dropped)."""
    src = df.filter(F.col("title").isNotNull()).withColumn("only_str", drop_digits("title"))
    out = Pipeline(stages=term_stages()).fit(src).transform(src)
    return out.drop("only_str", "words")


def story_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(story_id, term) for every term occurrence."""
    # explode_outer + NULL filter: a plain explode makes Catalyst add a size() > 0 filter
    # that evaluates the array expression a second and third time.
    return (with_terms(headlines(spark, base_dir).select("story_id", "title"))
            .select("story_id", F.explode_outer("terms").alias("term"))
            .filter(F.col("term").isNotNull()))


def category_indexer() -> StringIndexer:
    return StringIndexer(inputCol="category", outputCol="category_index",
                         stringOrderType="frequencyDesc", handleInvalid="skip")


def headline_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per story with a title: category, its frequency index and the term list."""
    stories = headlines(spark, base_dir).select("story_id", "title", "category")
    index = category_indexer().fit(stories)
    return (index.transform(with_terms(stories))
            .select("story_id", "category", "category_index", "terms"))


def headline_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every story with a category, labelled with the category's frequency index."""
    stories = headlines(spark, base_dir).select("story_id", "category").filter(
        F.col("category").isNotNull())
    return category_indexer().fit(stories).transform(stories)


def headline_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each term in each headline; every term counts, however rare."""
    return story_terms(spark, base_dir).groupBy("story_id", "term").agg(F.count(F.lit(1)).alias("count"))


def term_count_vectors(terms: DataFrame, vocabulary_size: int = VOCABULARY_SIZE):
    """(model, vectors): term counts per row over a learned vocabulary of at most
    ``vocabulary_size`` terms, as sparse vectors for model training.

    ``CountVectorizer`` counts terms with a distributed aggregate and keeps
    the most frequent ``vocabulary_size`` in the model (a bounded list).
    """
    model = CountVectorizer(inputCol="terms", outputCol="counts",
                            vocabSize=vocabulary_size, minDF=1.0).fit(terms)
    return model, model.transform(terms)


def classify_headlines(stories: DataFrame, seed: int = 7) -> DataFrame:
    """``split``, ``category`` and naive Bayes ``predicted`` category of every story.

    ``stories`` has ``story_id``, ``category`` and ``terms``.  Stories with equal terms fall on
    the same side.  Every train term counts, with its logarithmic count per category held in
    one array, so a story's scores are sums over a single join.  Train stories without a
    category teach nothing; ties go to the later category in the alphabet.
    """
    split = keyed_split(stories, F.concat_ws(" ", "terms"), seed)
    occurrences = split.select("story_id", "split", "category", F.explode_outer("terms").alias("term")
                               ).filter("term IS NOT NULL")
    learned = "split = 'train' AND category IS NOT NULL"
    counts = occurrences.filter(learned).groupBy("term", "category").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r.category: r.n for r in split.filter(learned).groupBy("category")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.category: r.n for r in counts.groupBy("category").agg(F.sum("n").alias("n")).collect()}
    vocabulary = counts.select("term").distinct().count()
    classes = sorted(sizes)
    if not classes:
        return split.select("story_id", "split", "category", F.lit(None).cast("string").alias("predicted"))
    per_term = counts.groupBy("term").agg(F.array(*[
        F.log(F.coalesce(F.sum(F.when(F.col("category") == c, F.col("n"))), F.lit(0)) + 1.0)
        - math.log(max(totals.get(c, 0) + vocabulary, 1)) for c in classes]).alias("weights"))
    evidence = (join_per_key(occurrences.select("story_id", "term"), per_term, "term")
                .groupBy("story_id").agg(*[F.sum(F.col("weights")[i]).alias(f"_{i}")
                                           for i in range(len(classes))]))
    scores = [F.struct((F.coalesce(F.col(f"_{i}"), F.lit(0.0)) + math.log(sizes[c] + 1)).alias("score"),
                       F.lit(c).alias("category")) for i, c in enumerate(classes)]
    return split.join(evidence, "story_id", "left").select(
        "story_id", "split", "category", F.array_max(F.array(*scores))["category"].alias("predicted"))


def headline_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the category of every story with a title from its terms."""
    path = work_path(spark, "headline_classification")
    stories = with_terms(headlines(spark, base_dir).select("story_id", "title", "category"))
    stories.select("story_id", "category", "terms").write.parquet(path)
    return classify_headlines(spark.read.parquet(path))


def headline_top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent headline terms; ties by term in code-point order."""
    top = top_values(story_terms(spark, base_dir), "term", k, out="occurrences")
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("occurrences").desc(), F.col("term"))).cast("int"))
    return ranked.select("rank", "term", "occurrences")


def headline_category_counts(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Stories per category, most frequent first, top k (NULL is a category)."""
    return top_values(headlines(spark, base_dir), "category", k, out="stories")


def headline_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each headline column holding NULLs, with its NULL count."""
    return null_profile(headlines(spark, base_dir))


def headline_distinct_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stories and distinct exact titles, a NULL title counting as one value."""
    df = headlines(spark, base_dir)
    return df.agg(F.count(F.lit(1)).alias("stories"),
                  distinct_count_with_null(df, "title").alias("distinct_titles"))


def headline_duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised titles (stripped, lower-cased) published as two or more stories."""
    df = headlines(spark, base_dir).filter(F.col("title").isNotNull())
    norm = F.lower(strip("title")).alias("title")
    return (df.select(norm, "publisher", "published_at")
              .groupBy("title")
              .agg(F.count(F.lit(1)).alias("stories"),
                   F.count_distinct("publisher").alias("publishers"),
                   F.min("published_at").alias("first_published"))
              .filter(F.col("stories") >= 2))


# --------------------------------------------------------- SQL oracles

def _terms_cte() -> str:
    return rf"""
WITH toks AS (
  SELECT story_id, title, category,
    list_filter(string_split_regex(lower(regexp_replace(title, '[0-9]+', '', 'g')), '[^A-Za-z0-9_]'),
                lambda t: t <> '') AS words
  FROM news_headlines WHERE title IS NOT NULL
), terms AS (
  SELECT story_id, category, list_filter(words, lambda t: NOT list_contains({stop_words_sql_list()}, lower(t))) AS terms
  FROM toks
), occ AS (SELECT story_id, unnest(terms) AS term FROM terms)
"""


HEADLINE_TERM_COUNTS_SQL = _terms_cte() + """
SELECT story_id, term, count(*) AS count FROM occ GROUP BY story_id, term
"""

HEADLINE_TOP_WORDS_SQL = _terms_cte() + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS rank, term,
       count(*) AS occurrences
FROM occ GROUP BY term ORDER BY count(*) DESC, term LIMIT 20
"""

_CATEGORY_INDEX_CTE = """
cat AS (
  SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS category_index
  FROM news_headlines WHERE category IS NOT NULL GROUP BY category
)
"""

HEADLINE_FEATURES_SQL = _terms_cte() + ", " + _CATEGORY_INDEX_CTE + """
SELECT t.story_id, t.category, c.category_index, t.terms FROM terms t JOIN cat c USING (category)
"""

HEADLINE_CATEGORY_INDEX_SQL = "WITH " + _CATEGORY_INDEX_CTE + """
SELECT story_id, category, category_index FROM news_headlines JOIN cat USING (category)
"""

HEADLINE_CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS stories FROM news_headlines GROUP BY category
ORDER BY stories DESC, category ASC NULLS LAST LIMIT 20
"""

_HEADLINE_COLUMNS = ["story_id", "title", "url", "publisher", "category", "hostname",
                     "published_at"]

HEADLINE_NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM news_headlines"
    for c in _HEADLINE_COLUMNS) + ") WHERE nulls > 0"

HEADLINE_DISTINCT_TITLES_SQL = """
SELECT count(*) AS stories, count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END)
  AS distinct_titles FROM news_headlines
"""

HEADLINE_DUPLICATE_TITLES_SQL = r"""
SELECT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title, count(*) AS stories,
       count(DISTINCT publisher) AS publishers, min(published_at) AS first_published
FROM news_headlines WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
