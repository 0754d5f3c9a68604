"""The mention jobs: link fetched news items to the assets they name.

Plan of the alias mention job:

1. Parse each item's publication day; items without one are quarantined.
2. Collapse repeated fetches: one row per ``(title, body, published_date)`` holding the first
   fetch by ``fetched_at, fetch_id, item_pos`` (a partial aggregate, so an article listed in
   thirty consecutive fetches is reduced map-side before the shuffle).
3. Match the alias dictionary against title and body of each distinct article (broadcast of
   the size-checked dictionary; no shuffle of the text).
4. Map each alias to a ticker and keep the first article per ``(title, published_date,
   ticker)``.

The tagger-based job adds organisation names found by an entity tagger, resolved to aliases
by fuzzy matching.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import catalog, settings, storage
from tidemark.functions.text import clean_org_name, token_sort_key
from tidemark.functions.similarity import name_similarity
from tidemark.operators.aliases import (
    alias_dictionary, best_fuzzy_alias, resolve_by_sort_key, substring_matches,
)
from tidemark.operators.dedup import first_wins, insert_if_absent
from tidemark.operators.ids import assign_dense_ids, max_id
from tidemark.sources.feeds import article_rows, document_items, with_published_date
from tidemark.functions.shipping import ship_by_value

ship_by_value(__name__)

MENTION_KEYS = ("title", "published_date", "ticker")
FETCH_ORDER = ("fetched_at", "fetch_id", "item_pos")
MENTION_COLUMNS = ("title", "published_date", "ticker", "source", "body", "url", "scraped_at")

MENTION_TABLE = T.StructType([
    T.StructField("content_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])


@dataclass
class MentionJobResult:
    mentions: DataFrame
    rejects: DataFrame


def dated_items(items: DataFrame) -> DataFrame:
    """Items with ``published_date`` and ``body`` (description, or '' when it has none)."""
    return with_published_date(items).withColumn(
        "body", F.coalesce(F.col("description"), F.lit("")))


def undated_items(items: DataFrame) -> DataFrame:
    """Quarantine: items whose stamp holds no RFC 822 date."""
    return dated_items(items).where(F.col("published_date").isNull()).select(
        "fetch_id", "item_pos", "feed_url", "pub_date", F.lit("bad_pub_date").alias("reason"))


def first_fetches(dated: DataFrame, undated: bool = False) -> DataFrame:
    """One row per distinct article text and day: the first fetch that delivered it.

    Articles without a parsable day are left out unless ``undated`` asks for them.
    """
    return first_wins(
        dated if undated else dated.where(F.col("published_date").isNotNull()),
        ["title", "body", "published_date"], FETCH_ORDER, ["feed_url", "link"],
    )


def _to_mention_rows(matched: DataFrame, feeds: DataFrame, columns: Sequence[str] = MENTION_COLUMNS) -> DataFrame:
    """The first fetch of each mention. Article texts are only shuffled if ``columns`` asks for them."""
    payload = ["feed_url", *[own for own, name in (("link", "url"), ("body", "body")) if name in columns]]
    firsts = first_wins(matched, MENTION_KEYS, FETCH_ORDER, payload)
    named = firsts.join(feeds.select("feed_url", "source_name"), "feed_url", "left")
    return named.withColumnsRenamed({"source_name": "source", "link": "url", "fetched_at": "scraped_at"}).select(*columns)


def alias_mentions(items: DataFrame, assets: DataFrame, feeds: DataFrame,
                   columns: Sequence[str] = MENTION_COLUMNS) -> MentionJobResult:
    """Mention rows for every article and asset whose alias occurs in its title or body."""
    dated = dated_items(items)
    articles = first_fetches(dated)
    aliases = resolve_by_sort_key(alias_dictionary(assets)).select("alias", "ticker")
    matched = substring_matches(articles, aliases, ["title", "body"])
    return MentionJobResult(_to_mention_rows(matched, feeds, columns), undated_items(items))


# A stand-in for a pretrained organisation tagger: runs of capitalised words, joined by
# single spaces or '&', with the punctuation that occurs inside company names.
_CAPITALISED_RUN = (
    r"(?U)\b\p{Lu}[\p{L}\p{N}'’.\-]*(?:(?:\s+|\s*&\s*)\p{Lu}[\p{L}\p{N}'’.\-]*)*"
)


def capitalised_runs(text: Column) -> Column:
    """Candidate organisation names of a text: its runs of capitalised words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_CAPITALISED_RUN), 0)


Tagger = Callable[[pd.Series], pd.Series]


def extract_organisations(articles: DataFrame, text_cols=("title", "body"),
                          tagger: Tagger | None = None) -> DataFrame:
    """Add ``organisations``: cleaned organisation names found in the text columns.

    The default finds capitalised runs inside the JVM. A caller's tagger (pandas Series of
    texts to a Series of lists of names) runs batched over Arrow.
    """
    if tagger is None:
        found = [capitalised_runs(F.col(c)) for c in text_cols]
    else:
        udf = F.pandas_udf(tagger, T.ArrayType(T.StringType()))
        found = [udf(F.coalesce(F.col(c), F.lit(""))) for c in text_cols]
    names = F.flatten(F.array(*found))
    cleaned = F.filter(F.transform(names, clean_org_name), lambda s: s != F.lit(""))
    return articles.withColumn("organisations", F.array_distinct(cleaned))


def candidate_names(articles: DataFrame, aliases: DataFrame, article_id: str,
                    tagger: Tagger | None = None) -> DataFrame:
    """Per article, the distinct union of tagged organisation names and alias substrings.

    ``articles`` are stored rows numbered by ``article_id``. Only that number goes with each
    candidate, so an article's text isn't repeated for every name in it.
    """
    tagged = extract_organisations(articles, tagger=tagger)
    from_tagger = tagged.select(article_id, F.explode("organisations").alias("candidate"))
    from_alias = substring_matches(articles, aliases.select("alias"), ["title", "body"], article_id)
    found = from_tagger.unionByName(from_alias.select(article_id, F.col("alias").alias("candidate")))
    return storage.materialize(found.distinct(), articles.sparkSession, "candidates")


def numbered_articles(articles: DataFrame) -> DataFrame:
    """The articles, written once, with a number for each in ``article_id``."""
    return storage.materialize(
        articles.withColumn("article_id", F.monotonically_increasing_id()), articles.sparkSession, "articles")


def resolved_articles(articles: DataFrame, assets: DataFrame, threshold: float = settings.FUZZY_THRESHOLD,
                      tagger: Tagger | None = None) -> DataFrame:
    """Each article with every ticker to which fuzzy matching resolves one of its candidates."""
    numbered, aliases = numbered_articles(articles), alias_dictionary(assets)
    cands = candidate_names(numbered, aliases, "article_id", tagger)
    best = best_fuzzy_alias(cands.select("candidate"), aliases, threshold)
    tickers = cands.join(best.select("candidate", "ticker"), "candidate").select("article_id", "ticker").distinct()
    return numbered.join(tickers, "article_id").drop("article_id")


def tagged_mentions(items: DataFrame, assets: DataFrame, feeds: DataFrame,
                    threshold: float = settings.FUZZY_THRESHOLD,
                    tagger: Tagger | None = None) -> MentionJobResult:
    """Mention rows from tagged names and alias substrings, resolved by fuzzy matching."""
    matched = resolved_articles(first_fetches(dated_items(items)), assets, threshold, tagger)
    return MentionJobResult(_to_mention_rows(matched, feeds), undated_items(items))


def load_mentions(spark: SparkSession, mentions: DataFrame, target: str) -> DataFrame:
    """Insert-if-absent into the stored mention table, with content ids above the stored ones."""
    stored = storage.read_or_empty(spark, target, MENTION_TABLE)
    added = insert_if_absent(mentions, stored, MENTION_KEYS, ["scraped_at"],
                             ["source", "body", "url"])
    # Mentions of the most quoted fund can be a large share of a batch, so ids are numbered
    # per partition of the written batch rather than per ticker.
    added = storage.materialize(added, spark, "mention-rows")
    added = assign_dense_ids(added, max_id(stored, "content_id"), "content_id")
    added = storage.materialize(added.select(*MENTION_TABLE.fieldNames()), spark, "mention-batch")
    storage.append(added, target)
    return added


# ----------------------------------------------------------------------------- queries


def _inputs(spark: SparkSession, root: str):
    return (catalog.feed_items(spark, root), catalog.asset_master(spark, root),
            catalog.news_feeds(spark, root))


def mention_table(spark: SparkSession, root: str, columns: Sequence[str] = MENTION_COLUMNS) -> DataFrame:
    """One mention per article and asset named by alias in its title or body; first fetch wins."""
    return alias_mentions(*_inputs(spark, root), columns).mentions


def tagged_mention_table(spark: SparkSession, root: str) -> DataFrame:
    """Mentions found by the organisation tagger and alias substrings, fuzzy-resolved."""
    return tagged_mentions(*_inputs(spark, root)).mentions.select(*MENTION_COLUMNS)


def feed_articles(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched item as an article row with its source name."""
    return article_rows(catalog.feed_items(spark, root), catalog.news_feeds(spark, root))


def item_dates(spark: SparkSession, root: str) -> DataFrame:
    """Publication day of every fetched item, in the stamp's own offset."""
    return with_published_date(catalog.feed_items(spark, root)).select(
        "fetch_id", "item_pos", "published_date")


def aliases(spark: SparkSession, root: str) -> DataFrame:
    """The alias dictionary with tie-breaking ranks."""
    return alias_dictionary(catalog.asset_master(spark, root))


def cleaned_names(spark: SparkSession, root: str) -> DataFrame:
    """Asset names with corporate suffix words and full stops removed."""
    return catalog.asset_master(spark, root).select(
        "asset_id", "name", clean_org_name(F.col("name")).alias("cleaned"))


def alias_sort_keys(spark: SparkSession, root: str) -> DataFrame:
    """Token-sort key of every alias."""
    return aliases(spark, root).select("alias", token_sort_key(F.col("alias")).alias("sort_key"))


def name_pseudonym_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Token-sort Indel similarity of each asset's name and its own pseudonym."""
    a = catalog.asset_master(spark, root).where(F.col("pseudonym").isNotNull())
    return a.select("asset_id", name_similarity(
        token_sort_key(F.col("name")), token_sort_key(F.col("pseudonym"))).alias("score"))


def fuzzy_resolved_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned asset names resolved to their best alias when the similarity reaches 85."""
    cands = cleaned_names(spark, root).select(F.col("cleaned").alias("candidate")).where(
        F.col("candidate") != "")
    return best_fuzzy_alias(cands, aliases(spark, root), settings.FUZZY_THRESHOLD)


def alias_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every alias occurring in an item's title or description, case ignored."""
    items = catalog.feed_items(spark, root)
    texts = items.select("link", "title", "description").distinct()
    matched = substring_matches(texts, aliases(spark, root).select("alias", "ticker"),
                                ["title", "description"])
    return matched.select("link", "title", "alias", "ticker").distinct()


def tagged_organisations(spark: SparkSession, root: str) -> DataFrame:
    """Organisation names tagged in each item's title and summary, cleaned."""
    items = dated_items(catalog.feed_items(spark, root))
    tagged = extract_organisations(items.select("fetch_id", "item_pos", "title", "body"))
    return tagged.select("fetch_id", "item_pos", F.explode("organisations").alias("organisation"))


def article_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per article, dated or not, the tagged names and alias substrings, without repeats."""
    items, assets, _ = _inputs(spark, root)
    articles = numbered_articles(first_fetches(dated_items(items), undated=True))
    cands = candidate_names(articles, alias_dictionary(assets), "article_id")
    return articles.join(cands, "article_id").select("title", "published_date", "link", "candidate").distinct()


def article_assets(spark: SparkSession, root: str) -> DataFrame:
    """Per article, dated or not, the assets its candidates resolve to by fuzzy matching."""
    items, assets, _ = _inputs(spark, root)
    articles = first_fetches(dated_items(items), undated=True)
    return resolved_articles(articles, assets).select("title", "published_date", "link", "ticker").distinct()


def _fetch_cutoff(items: DataFrame):
    return items.select(F.max("fetched_at").cast("date").cast(T.TimestampNTZType())).scalar()


def new_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Store the mentions of earlier fetches, then append and return those the latest day adds."""
    items, assets, feeds = _inputs(spark, root)
    latest = F.col("fetched_at") >= _fetch_cutoff(items)
    target = f"{storage.run_dir(spark, 'new-mentions')}/mentions"
    load_mentions(spark, alias_mentions(items.where(~latest), assets, feeds).mentions, target)
    added = load_mentions(spark, alias_mentions(items.where(latest), assets, feeds).mentions, target)
    return added.select(*MENTION_COLUMNS)


def load_documents(spark: SparkSession, documents: DataFrame, assets: DataFrame, feeds: DataFrame,
                   target: str, quarantine: str) -> DataFrame:
    """Insert-if-absent of the mentions in raw RSS documents; returns the rows added.

    Unreadable documents and items without a title or date are appended to ``quarantine``.
    """
    items, unread = document_items(documents)
    items = storage.materialize(items, spark, "document-items")
    result = alias_mentions(items, assets, feeds)
    storage.append_new(spark, unread.unionByName(result.rejects), quarantine, ["fetch_id", "item_pos"])
    return load_mentions(spark, result.mentions, target)


def new_document_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Store the mentions of the fetched items, then append and return those of the raw documents."""
    items, assets, feeds = _inputs(spark, root)
    folder = storage.run_dir(spark, "feed-documents")
    load_mentions(spark, alias_mentions(items, assets, feeds).mentions, f"{folder}/mentions")
    added = load_documents(spark, catalog.feed_documents(spark, root), assets, feeds, f"{folder}/mentions", f"{folder}/rejects")
    return added.select(*MENTION_COLUMNS)


def mentions_with_asset(spark: SparkSession, root: str) -> DataFrame:
    """Every stored mention with its asset's name (highest asset_id when a ticker repeats)."""
    assets = catalog.asset_master(spark, root)
    names = assets.groupBy("ticker").agg(F.max_by("name", "asset_id").alias("name"))
    return mention_table(spark, root, MENTION_KEYS).join(names, "ticker", "left").select(
        "title", "published_date", "ticker", "name")


def daily_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored mentions and distinct sources per ticker and publication day."""
    return mention_table(spark, root, (*MENTION_KEYS, "source")).groupBy("ticker", "published_date").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.countDistinct("source").alias("n_sources"),
    )


def feed_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: fetches, items, distinct links and undatable items; listed feeds included."""
    items = with_published_date(catalog.feed_items(spark, root))
    feeds = catalog.news_feeds(spark, root)
    per_feed = items.groupBy("feed_url").agg(
        F.countDistinct("fetch_id").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("link").alias("n_links"),
        F.count_if(F.col("published_date").isNull()).alias("n_undated"),
    )
    joined = per_feed.join(feeds.select("feed_url", "source_name"), "feed_url", "full")
    return joined.select(
        "feed_url", F.col("source_name").alias("source"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_fetches", "n_items", "n_links", "n_undated")],
    )


def distinct_links_per_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct links per feed and fetch month (HyperLogLog++), exact row count."""
    items = catalog.feed_items(spark, root)
    return items.groupBy("feed_url", F.trunc("fetched_at", "month").alias("month")).agg(
        F.approx_count_distinct("link", rsd).alias("n_links"),
        F.count(F.lit(1)).alias("n_rows"),
    )



def run_mention_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the alias mentions with content ids, quarantining undated items; return them."""
    folder = storage.run_dir(spark, "mention-job")
    result = alias_mentions(*_inputs(spark, root))
    storage.append_new(spark, result.rejects, f"{folder}/undated_items", ["fetch_id", "item_pos"])
    load_mentions(spark, result.mentions, f"{folder}/mentions")
    stored = storage.read_or_empty(spark, f"{folder}/mentions", MENTION_TABLE)
    return stored.select(*MENTION_COLUMNS)



def ambiguous_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Aliases held by more than one asset: the ticker mentions go to, and every holder.

    A name or pseudonym shared by several assets links every mention to one of them (the
    latest entry); this report lists those aliases so the asset list can be disambiguated.
    """
    assets = catalog.asset_master(spark, root)
    held = assets.select(
        "asset_id", "ticker", F.explode(F.array("name", "pseudonym")).alias("alias"),
    ).where(F.col("alias").isNotNull())
    return held.groupBy("alias").agg(
        F.max_by("ticker", "asset_id").alias("ticker"),
        F.countDistinct("asset_id").alias("n_assets"),
        F.array_sort(F.collect_set("ticker")).alias("tickers"),
    ).where(F.col("n_assets") > 1)


# ----------------------------------------------------------------------------- SQL statements
# DuckDB statements stating what the mention queries return.

_RFC822_SQL = r"'^\s*(?:[A-Za-z]{3},\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})(?:\s|$)'"

ALIASES_SQL_CTE = r"""
aliases AS (
    SELECT alias, arg_max(ticker, asset_id) AS ticker, min(2 * asset_id + pos) AS alias_rank
    FROM (SELECT asset_id, ticker, name AS alias, 0 AS pos FROM asset_master
          UNION ALL
          SELECT asset_id, ticker, pseudonym AS alias, 1 AS pos FROM asset_master
          WHERE pseudonym IS NOT NULL)
    WHERE alias IS NOT NULL
    GROUP BY alias
),
alias_keys AS (
    SELECT *, array_to_string(list_sort(list_filter(
               regexp_split_to_array(lower(alias), '\s+'), lambda x: x <> '')), ' ') AS sort_key
    FROM aliases
),
resolved AS (
    SELECT k.alias, w.ticker
    FROM alias_keys k
    JOIN (SELECT sort_key, arg_min(ticker, alias_rank) AS ticker FROM alias_keys GROUP BY sort_key) w
      ON k.sort_key = w.sort_key
)"""

DATED_ITEMS_SQL_CTE = ALIASES_SQL_CTE + f""",
stamp_parts AS (
    SELECT *, coalesce(description, '') AS body,
           regexp_extract(pub_date, {_RFC822_SQL}, 1) AS d_day,
           regexp_extract(pub_date, {_RFC822_SQL}, 2) AS d_mon,
           regexp_extract(pub_date, {_RFC822_SQL}, 3) AS d_year
    FROM feed_items
),
dated AS (
    SELECT * EXCLUDE (d_day, d_mon, d_year),
           CASE WHEN d_day <> '' THEN CAST(try_strptime(
               d_day || ' ' || upper(d_mon[1]) || lower(d_mon[2:]) || ' ' || d_year, '%d %b %Y')
               AS DATE) END AS published_date
    FROM stamp_parts
)"""

MENTIONS_SQL_CTE = DATED_ITEMS_SQL_CTE + """,
matched AS (
    SELECT d.*, r.ticker
    FROM dated d JOIN resolved r
      ON contains(lower(d.title), lower(r.alias)) OR contains(lower(d.body), lower(r.alias))
    WHERE d.published_date IS NOT NULL
),
mentions AS (
    SELECT m.title, m.published_date, m.ticker, f.source_name AS source, m.body,
           m.link AS url, m.fetched_at AS scraped_at
    FROM (SELECT *, row_number() OVER (PARTITION BY title, published_date, ticker
                                       ORDER BY fetched_at, fetch_id, item_pos) AS rn
          FROM matched) m
    LEFT JOIN news_feeds f ON m.feed_url = f.feed_url
    WHERE m.rn = 1
)"""

ALIASES_SQL = "WITH " + ALIASES_SQL_CTE + """
SELECT alias, ticker, alias_rank FROM aliases"""

ALIAS_SORT_KEYS_SQL = "WITH " + ALIASES_SQL_CTE + """
SELECT alias, sort_key FROM alias_keys"""

ALIAS_OCCURRENCES_SQL = "WITH " + ALIASES_SQL_CTE + """
SELECT DISTINCT i.link, i.title, a.alias, a.ticker
FROM feed_items i JOIN aliases a
  ON contains(lower(i.title), lower(a.alias))
  OR contains(lower(coalesce(i.description, '')), lower(a.alias))"""

ITEM_DATES_SQL = "WITH " + DATED_ITEMS_SQL_CTE + """
SELECT fetch_id, item_pos, published_date FROM dated"""

FEED_ARTICLES_SQL = """
SELECT i.fetch_id, i.item_pos, f.source_name AS source, i.title, i.link, i.pub_date AS published,
       coalesce(i.description, '') AS summary, i.fetched_at AS scraped_at
FROM feed_items i LEFT JOIN news_feeds f ON i.feed_url = f.feed_url"""

MENTION_TABLE_SQL = "WITH " + MENTIONS_SQL_CTE + """
SELECT title, published_date, ticker, source, body, url, scraped_at FROM mentions"""

_FETCH_CUTOFF_SQL = "(SELECT CAST(CAST(max(fetched_at) AS DATE) AS TIMESTAMP) FROM feed_items)"

NEW_MENTIONS_SQL = "WITH " + DATED_ITEMS_SQL_CTE + f""",
matched AS (
    SELECT d.*, r.ticker, fetched_at < {_FETCH_CUTOFF_SQL} AS is_stored
    FROM dated d JOIN resolved r
      ON contains(lower(d.title), lower(r.alias)) OR contains(lower(d.body), lower(r.alias))
    WHERE d.published_date IS NOT NULL
),
stored AS (SELECT DISTINCT title, published_date, ticker FROM matched WHERE is_stored),
batch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, published_date, ticker
                                                ORDER BY fetched_at, fetch_id, item_pos) AS rn
                   FROM matched WHERE NOT is_stored) WHERE rn = 1
)
SELECT b.title, b.published_date, b.ticker, f.source_name AS source, b.body, b.link AS url,
       b.fetched_at AS scraped_at
FROM batch b LEFT JOIN news_feeds f ON b.feed_url = f.feed_url
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.title = b.title
                  AND s.published_date = b.published_date AND s.ticker = b.ticker)"""

MENTIONS_WITH_ASSET_SQL = "WITH " + MENTIONS_SQL_CTE + """,
names AS (SELECT ticker, arg_max(name, asset_id) AS name FROM asset_master GROUP BY ticker)
SELECT m.title, m.published_date, m.ticker, n.name
FROM mentions m LEFT JOIN names n ON m.ticker = n.ticker"""

DAILY_MENTION_COUNTS_SQL = "WITH " + MENTIONS_SQL_CTE + """
SELECT ticker, published_date, count(*) AS n_mentions, count(DISTINCT source) AS n_sources
FROM mentions GROUP BY ticker, published_date"""

FEED_ACTIVITY_SQL = "WITH " + DATED_ITEMS_SQL_CTE + """,
per_feed AS (
    SELECT feed_url, count(DISTINCT fetch_id) AS n_fetches, count(*) AS n_items,
           count(DISTINCT link) AS n_links, count(*) FILTER (WHERE published_date IS NULL) AS n_undated
    FROM dated GROUP BY feed_url
),
urls AS (SELECT feed_url FROM per_feed UNION SELECT feed_url FROM news_feeds)
SELECT u.feed_url, f.source_name AS source, coalesce(p.n_fetches, 0) AS n_fetches,
       coalesce(p.n_items, 0) AS n_items, coalesce(p.n_links, 0) AS n_links,
       coalesce(p.n_undated, 0) AS n_undated
FROM urls u LEFT JOIN per_feed p ON u.feed_url = p.feed_url
LEFT JOIN news_feeds f ON u.feed_url = f.feed_url"""

AMBIGUOUS_ALIASES_SQL = """
SELECT alias, arg_max(ticker, asset_id) AS ticker, count(DISTINCT asset_id) AS n_assets,
       list_sort(list(DISTINCT ticker)) AS tickers
FROM (SELECT asset_id, ticker, name AS alias FROM asset_master
      UNION ALL
      SELECT asset_id, ticker, pseudonym AS alias FROM asset_master WHERE pseudonym IS NOT NULL)
WHERE alias IS NOT NULL
GROUP BY alias
HAVING count(DISTINCT asset_id) > 1"""
