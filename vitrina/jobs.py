"""Named jobs: one callable per job, taking ``(spark, root)``.

``root`` is a catalog folder holding ``<table>.parquet`` for the catalog
tables (category, page, product, size), the stored fetches (snapshot) and the
request tables (crawl_request, feed_request, removal_request).  Each job reads
whole tables and returns a DataFrame; jobs that change the catalog write a new
version into a store under the session's checkpoint folder and return the
table as written.

Parameters the jobs need beyond the tables have fixed defaults here, so a
rerun over the same folder gives the same result: the crawl clock, the export
form values and the batch seed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import (analytics, audit, cleanup, compaction, drift, extract, feed, history, merge,
                               overview, quarantine, refresh, reports, snapshots, whole_shop, withdrawal)
from vitrina.schemas import CATALOG_TABLES
from vitrina.session import work_folder
from vitrina.plans import crawl, export
from vitrina.sources.catalog import Catalog
from vitrina.sources.store import CatalogStore

# Clock of the batch crawl jobs: fixed so that reruns are reproducible.
CRAWL_CLOCK = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)
# Base of category and listing pages (ends in '/') and of product links (does not).
CATEGORY_BASE = "https://www.ride-gear.example/shop/ru_RU/"
LINK_BASE = "https://www.ride-gear.example/shop/ru_RU"
# Default export form values: gender label, euro-to-rouble rate, rouble margin.
FEED_GENDER = "Мужской"

# Snapshot files that one batch of the ingest stream takes, so that a backlog
# is worked off in batches of bounded size.
INGEST_FILES = 100
FEED_COURSE = 90.0
FEED_MARGIN = 500.0
BATCH_SEED = 42
BATCH_SIZE = 10


def _catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def _store(spark: SparkSession, root: str, job: str) -> CatalogStore:
    """A new store for one run of ``job``, starting from the tables in ``root``."""
    store = CatalogStore(spark, work_folder(spark, job))
    store.register({name: root for name in CATALOG_TABLES})
    return store


def _commit(spark: SparkSession, root: str, job: str,
            frames: dict[str, DataFrame]) -> CatalogStore:
    store = _store(spark, root, job)
    store.commit(frames)
    return store


# -- monitor reports ----------------------------------------------------------

def category_progress(spark: SparkSession, root: str) -> DataFrame:
    """Finished products and page rows per category, with the percentage."""
    c = _catalog(spark, root)
    return reports.category_progress(c.page, c.product)


def status_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON status document the monitor polls."""
    c = _catalog(spark, root)
    return reports.status_json(reports.category_progress(c.page, c.product))


def category_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Monitor list: categories with progress, in crawl priority order."""
    c = _catalog(spark, root)
    return reports.category_dashboard(c.category, reports.category_progress(c.page, c.product))


def exportable_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories with at least one finished product."""
    c = _catalog(spark, root)
    return reports.exportable_categories(c.category, reports.category_progress(c.page, c.product))


def category_progress_labels(spark: SparkSession, root: str) -> DataFrame:
    """The monitor's progress label per category, e.g. '23 из 40 (57%)'."""
    c = _catalog(spark, root)
    return reports.category_progress_labels(c.category, reports.category_progress(c.page, c.product))


def product_price_errors(spark: SparkSession, root: str) -> DataFrame:
    """Products whose price cannot be repriced for export, to fix before exporting."""
    c = _catalog(spark, root)
    return analytics.product_price_errors(c.product, c.page, FEED_COURSE, FEED_MARGIN)


def category_list(spark: SparkSession, root: str) -> DataFrame:
    """Categories in crawl priority order."""
    return reports.category_list(_catalog(spark, root).category)


def pending_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories still to enrich or crawl, in priority order."""
    return reports.pending_categories(_catalog(spark, root).category)


def category_url_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Start URLs submitted more than once."""
    return reports.category_url_duplicates(_catalog(spark, root).category)


def cross_listed_products(spark: SparkSession, root: str) -> DataFrame:
    """Product URLs listed in several categories."""
    return reports.cross_listed_products(_catalog(spark, root).page)


def category_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Breadcrumb tree with category counts per node."""
    return reports.category_hierarchy(_catalog(spark, root).category)


# -- catalog changes --------------------------------------------------------

def category_seed(spark: SparkSession, root: str) -> DataFrame:
    """Append submitted start URLs as new categories; returns the new table."""
    c = _catalog(spark, root)
    table = merge.category_insert(c.category, c.crawl_request, CRAWL_CLOCK)
    return _commit(spark, root, "category_seed", {"category": table}).read("category")


def category_mark_done(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in rule: a category is done once any of its pages is done."""
    c = _catalog(spark, root)
    table = reports.category_mark_done(c.category, c.page)
    return _commit(spark, root, "category_mark_done", {"category": table}).read("category")


def category_delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested categories with everything under them; returns removed rows."""
    c = _catalog(spark, root)
    frames = merge.category_delete_cascade(c.category, c.page, c.product, c.size,
                                           c.removal_request)
    return _commit(spark, root, "category_delete_cascade", frames).read("removed")


def catalog_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalog without orphans and doubled rows; returns what became of every row."""
    c = _catalog(spark, root)
    tables = {name: c.table(name) for name in CATALOG_TABLES}
    maps = cleanup.survivor_maps(tables)
    frames = cleanup.cleaned(tables, maps) | {"cleanup": cleanup.cleanup_report(tables, maps)}
    return _commit(spark, root, "catalog_cleanup", frames).read("cleanup")


# -- export feed ------------------------------------------------------------

def _feed(c: Catalog, category_ids: DataFrame | None = None, gender=FEED_GENDER,
          course=FEED_COURSE, margin=FEED_MARGIN) -> DataFrame:
    return feed.shop_feed(c.category, c.page, c.product, c.size, category_ids,
                          gender, course, margin)


def shop_feed(spark: SparkSession, root: str) -> DataFrame:
    """The ordered import feed of every category, with the default form values."""
    return feed.ordered(_feed(_catalog(spark, root)))


def shop_feed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write every category's feed as one CSV file; returns (category_id, file, rows)."""
    path = work_folder(spark, "shop_feed_csv")
    rows = _feed(_catalog(spark, root))
    export.write_feed_csv(rows, path)
    return export.feed_files(spark, path, rows)


def whole_shop_import(spark: SparkSession, root: str) -> DataFrame:
    """Write one import of the category tree with every product once; returns its numbered rows."""
    c = _catalog(spark, root)
    rows = whole_shop.import_rows(c.category, c.page, c.product, c.size, FEED_GENDER, FEED_COURSE, FEED_MARGIN)
    store = _commit(spark, root, "whole_shop_import", {"import": rows})
    rows = store.read("import")
    export.write_import_csv(rows, f"{store.root}/import")
    return whole_shop.numbered_rows(rows)


def feed_request_exports(spark: SparkSession, root: str) -> DataFrame:
    """The feed of every export form request, with its own rate, margin and gender."""
    c = _catalog(spark, root)
    rows = export.request_exports(c.feed_request, c.category, c.page, c.product, c.size)
    return rows.orderBy("request_no", F.col("product_id").asc_nulls_first(), "row_seq")


def feed_parent_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parent-row values of every product in the feed."""
    c = _catalog(spark, root)
    facts = feed.product_facts(c.product, c.page, c.size, FEED_COURSE, FEED_MARGIN)
    return feed.feed_parent_rows(facts, FEED_GENDER)


def feed_variant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Variant-row values of every product in the feed, numbered per product."""
    c = _catalog(spark, root)
    facts = feed.product_facts(c.product, c.page, c.size, FEED_COURSE, FEED_MARGIN)
    return feed.feed_variant_rows(facts)


def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products and feed rows per category."""
    c = _catalog(spark, root)
    return feed.feed_row_counts(c.category, c.page, c.product, c.size)


def product_size_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product: size rows, variants, stock and the sorted size list."""
    c = _catalog(spark, root)
    return feed.product_size_summary(c.product, c.size)


# -- prices and catalog analytics ---------------------------------------------

def product_price_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Every stored price repriced into roubles, with conversion failures flagged."""
    return analytics.product_price_conversion(_catalog(spark, root).product,
                                              FEED_COURSE, FEED_MARGIN)


def price_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return analytics.price_stats_by_category(c.product, c.page, FEED_COURSE, FEED_MARGIN)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return analytics.approx_price_quantiles(c.product, c.page, FEED_COURSE, FEED_MARGIN)


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return analytics.currency_mix(c.product, c.page)


def manufacturer_summary(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return analytics.manufacturer_summary(c.product, c.page, c.size)


def top_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return analytics.top_manufacturers(c.product, c.page)


def size_availability_by_category(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return analytics.size_availability_by_category(c.product, c.page, c.size)


def approx_distinct_links(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_links(_catalog(spark, root).page)


# -- crawl frontier and requests ------------------------------------------------

def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listing-page URLs to fetch for pending categories."""
    return analytics.listing_pages(_catalog(spark, root).category)


def product_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Pending product pages still to fetch, and whether a stored fetch exists."""
    c = _catalog(spark, root)
    return analytics.product_frontier(c.page, c.product, c.snapshot)


def random_page_batch(spark: SparkSession, root: str) -> DataFrame:
    """A seeded random batch of pending pages to fetch next."""
    return analytics.random_page_batch(_catalog(spark, root).page, BATCH_SIZE, BATCH_SEED)


def stale_products(spark: SparkSession, root: str) -> DataFrame:
    """Finished products whose page was not fetched for 30 days."""
    c = _catalog(spark, root)
    return analytics.stale_products(c.product, c.snapshot, CRAWL_CLOCK)


def crawl_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fetches per day and page kind, with failures."""
    c = _catalog(spark, root)
    return analytics.crawl_daily_counts(c.snapshot, c.page, c.category)


def seed_acceptance(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return analytics.seed_acceptance(c.crawl_request, c.category)


def feed_request_params(spark: SparkSession, root: str) -> DataFrame:
    c = _catalog(spark, root)
    return analytics.feed_request_params(c.feed_request, c.category)


# -- stored pages and extraction ----------------------------------------------

def snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest usable stored document per URL."""
    return snapshots.snapshot_latest(_catalog(spark, root).snapshot)


def product_extract(spark: SparkSession, root: str) -> DataFrame:
    """Product record extracted from each URL's newest stored document."""
    latest = snapshots.snapshot_latest(_catalog(spark, root).snapshot)
    return extract.extract_product(latest).select(*extract.PRODUCT_RECORD_COLUMNS)


def size_availability(spark: SparkSession, root: str) -> DataFrame:
    """Size labels of each newest ready product page, with availability."""
    latest = snapshots.snapshot_latest(_catalog(spark, root).snapshot)
    # The clicked variant only gives a picture.
    latest = latest.withColumn("html_after_click", F.lit(None).cast("string"))
    return extract.size_labels(extract.extract_product(latest))


def category_meta_extract(spark: SparkSession, root: str) -> DataFrame:
    """Pager and breadcrumb facts of each stored category page."""
    c = _catalog(spark, root)
    latest = snapshots.latest_for(c.snapshot, c.category.select("url"))
    return extract.extract_category_meta(latest)


def listing_link_extract(spark: SparkSession, root: str) -> DataFrame:
    """Product links on each URL's newest stored document."""
    latest = snapshots.snapshot_latest(_catalog(spark, root).snapshot)
    return extract.extract_product_links(latest)


def select_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every selector of the shop profile matched across all stored documents."""
    snap = _catalog(spark, root).snapshot.filter("html IS NOT NULL")
    return extract.select_elements(snap, extract.profile_selectors())


# -- crawl stages ---------------------------------------------------------------

def category_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Enrich pending categories from their newest stored page; returns the new table.

    Categories whose page failed to parse are written to ``enrich_failures``
    in the same version and stay pending.
    """
    c = _catalog(spark, root)
    table, failures = crawl.enrich(c.category, c.snapshot, CRAWL_CLOCK)
    store = _commit(spark, root, "category_enrich",
                    {"category": table, "enrich_failures": failures})
    return store.read("category")


def link_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Add product links of stored listing pages as pending pages; returns the new table."""
    c = _catalog(spark, root)
    table = crawl.discover(c.category, c.page, c.snapshot, CRAWL_CLOCK)
    return _commit(spark, root, "link_discovery", {"page": table}).read("page")


def _ingest_version(spark: SparkSession, root: str, job: str):
    c = _catalog(spark, root)
    result = crawl.ingest(c.page, c.product, c.size, c.snapshot, CRAWL_CLOCK)
    return _commit(spark, root, job, {"product": result.product, "size": result.size,
                                      "page": result.page})


def product_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Upsert products from stored pages of pending pages; sizes and pages in the same version."""
    return _ingest_version(spark, root, "product_ingest").read("product")


def size_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The size table after ingest, keyed by the product's (page_id, url) and label."""
    store = _ingest_version(spark, root, "size_ingest")
    product = store.read("product").select(F.col("id").alias("product_id"), "page_id", "url")
    return store.read("size").join(product, "product_id").select(
        "page_id", "url", "value", "available")


def page_done_marking(spark: SparkSession, root: str) -> DataFrame:
    """The page table after ingest marks stored pages done."""
    return _ingest_version(spark, root, "page_done_marking").read("page")


def _tables(c: Catalog) -> crawl.CatalogTables:
    return crawl.CatalogTables(c.category, c.page, c.product, c.size)


def catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """One crawl pass (enrich, discover, ingest) committed as one version.

    Returns the per-table row counts of the new version.
    """
    c = _catalog(spark, root)
    tables = crawl.crawl_pass(_tables(c), c.snapshot, CRAWL_CLOCK)
    store = _commit(spark, root, "catalog_build", tables.as_dict())
    return _version_summary(spark, store, 1)


def catalog_build_fixpoint(spark: SparkSession, root: str, max_passes: int | None = None) -> DataFrame:
    """Repeat crawl passes until one changes nothing; one version per pass.

    Returns the row counts of the final version and the number of passes.  A
    catalog that still changes after ``max_passes`` raises an error.
    """
    c = _catalog(spark, root)
    store = _store(spark, root, "catalog_build_fixpoint")
    tables = _tables(c)
    prints = {n: crawl.fingerprint(t) for n, t in tables.as_dict().items()}
    passes = 0
    while True:
        if max_passes is not None and passes >= max_passes:
            raise RuntimeError(f"the catalog still changes after {passes} passes")
        passes += 1
        store.commit(crawl.crawl_pass(tables, c.snapshot, CRAWL_CLOCK).as_dict())
        written = store.catalog()
        tables = _tables(written)
        new_prints = {n: crawl.fingerprint(t) for n, t in tables.as_dict().items()}
        if new_prints == prints:
            break
        prints = new_prints
    return _version_summary(spark, store, passes)


def _version_summary(spark: SparkSession, store, passes: int) -> DataFrame:
    frames = [store.read(name).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in CATALOG_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "rows", F.lit(store.version()).alias("version"),
                      F.lit(passes).alias("passes"))


# -- histories, drift and data quality -------------------------------------------

def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price changes of each product page over its stored fetches."""
    c = _catalog(spark, root)
    return history.price_history(history.parsed_fetches(c.snapshot, c.page))


def availability_history(spark: SparkSession, root: str) -> DataFrame:
    """Availability changes of each size label over a page's stored fetches."""
    c = _catalog(spark, root)
    return history.availability_history(history.parsed_fetches(c.snapshot, c.page))


def snapshot_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored fetches that are still needed as a new table; returns them with the reasons."""
    c = _catalog(spark, root)
    needed = compaction.needed_fetches(c.snapshot, c.page).checkpoint()
    _commit(spark, root, "snapshot_compaction", {"snapshot": compaction.kept_fetches(c.snapshot, needed)})
    return needed.drop(*compaction.ADDRESS)


def extraction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day and product field, how often the field was found, against the week before."""
    c = _catalog(spark, root)
    return drift.extraction_drift(c.snapshot, c.page)


def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh finished products from newer fetches; returns what the next import has to change.

    Writes the new tables as one version, and a feed of the changed products only.
    """
    c = _catalog(spark, root)
    new = refresh.refresh_products(c.page, c.product, c.size, c.snapshot, CRAWL_CLOCK)
    changes = refresh.change_set(c.page, c.product, c.size, new, FEED_COURSE, FEED_MARGIN)
    store = _commit(spark, root, "catalog_refresh", {"product": new.product, "size": new.size, "changes": changes})
    changes = store.read("changes")
    export.write_feed_csv(refresh.partial_feed(c.page, new.product, new.size, changes, FEED_GENDER, FEED_COURSE, FEED_MARGIN),
                          f"{store.root}/feed")
    return changes


def catalog_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """Take products whose page is gone out of the catalog; returns them.

    Writes the tables without them as one version, and a last feed that takes them off sale.
    """
    c = _catalog(spark, root)
    gone = withdrawal.withdrawn_products(c.page, c.product, c.size, c.snapshot).checkpoint()
    frames = withdrawal.without_withdrawn(c.page, c.product, c.size, gone) | {"withdrawn": gone}
    store = _commit(spark, root, "catalog_withdrawal", frames)
    export.write_feed_csv(withdrawal.last_feed(c.page, c.product, c.size, gone, FEED_GENDER, FEED_COURSE, FEED_MARGIN),
                          f"{store.root}/feed")
    return store.read("withdrawn").drop("page_id")


def product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored products that differ from their newest ready page."""
    c = _catalog(spark, root)
    return history.product_changes(c.product, c.snapshot)


def snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Flag unusable stored fetches and write them to a quarantine table."""
    c = _catalog(spark, root)
    classified = quarantine.classify_snapshots(c.snapshot, c.page, FEED_COURSE, FEED_MARGIN)
    flagged = quarantine.snapshot_quarantine(classified)
    store = CatalogStore(spark, work_folder(spark, "snapshot_quarantine"))
    store.commit({"quarantine": flagged})
    return store.read("quarantine")


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the catalog's key, not-null and length rules."""
    c = _catalog(spark, root)
    return audit.constraint_audit({name: c.table(name) for name in CATALOG_TABLES})


def ingest_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pending pages per category by what ingest can do with them now."""
    c = _catalog(spark, root)
    return crawl.ingest_backlog(c.page, c.product, c.snapshot)


def discovery_yield(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages stored and links found per pending category."""
    c = _catalog(spark, root)
    return crawl.discovery_yield(c.category, c.page, c.snapshot)


# -- streams (run over the stored fetches until caught up) ------------------------

def _snapshot_source(root: str) -> str:
    return f"{root.rstrip('/')}/snapshot.parquet*"


def stream_category_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Category metadata kept current from streamed fetches; the final table."""
    from vitrina.streaming import catalog as streams
    query, store = streams.category_refresh(
        spark, _snapshot_source(root), root, work_folder(spark, "stream_category_refresh"),
        CRAWL_CLOCK)
    query.awaitTermination()
    return store.read("category")


def stream_link_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Pages added once per (category, url) from streamed listing pages; the final table."""
    from vitrina.streaming import catalog as streams
    query, store = streams.link_discovery(
        spark, _snapshot_source(root), root, work_folder(spark, "stream_link_discovery"),
        CRAWL_CLOCK)
    query.awaitTermination()
    return store.read("page")


def stream_product_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Products drained from streamed product pages; the final product table."""
    from vitrina.streaming import catalog as streams
    query, store = streams.product_ingest(
        spark, _snapshot_source(root), root, work_folder(spark, "stream_product_ingest"),
        CRAWL_CLOCK, max_files_per_trigger=INGEST_FILES)
    query.awaitTermination()
    return store.read("product")


def _streamed_catalog(spark: SparkSession, root: str, job: str) -> CatalogStore:
    from vitrina.streaming import build
    query, store = build.catalog_build(spark, _snapshot_source(root), root, work_folder(spark, job), CRAWL_CLOCK,
                                       max_files_per_trigger=INGEST_FILES)
    query.awaitTermination()
    return store


def stream_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """Enrich, discover and ingest over one stream; row counts of the last version."""
    store = _streamed_catalog(spark, root, "stream_catalog_build")
    return _version_summary(spark, store, store.version())


def stream_catalog_build_fixed(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog kept current from one stream; every final page with its category and product."""
    store = _streamed_catalog(spark, root, "stream_catalog_build_fixed")
    return overview.catalog_overview(*[store.read(name) for name in CATALOG_TABLES])


def stream_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress counts refreshed from the catalog's committed versions; the final table."""
    from vitrina.streaming import monitor
    catalog = _store(spark, root, "stream_progress_catalog")
    query, store = monitor.progress(spark, catalog.root, work_folder(spark, "stream_progress"),
                                    trigger=None)
    query.awaitTermination()
    return store.read("progress")


def stream_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price history maintained from streamed fetches; the final table."""
    from vitrina.streaming import quality
    query, store = quality.price_history(
        spark, _snapshot_source(root), root, work_folder(spark, "stream_price_history"))
    query.awaitTermination()
    return store.read("price_history")


def stream_snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine kept as fetches stream in; the final flagged rows."""
    from vitrina.streaming import quality
    query, store = quality.snapshot_quarantine(
        spark, _snapshot_source(root), root, work_folder(spark, "stream_snapshot_quarantine"),
        FEED_COURSE, FEED_MARGIN)
    query.awaitTermination()
    return store.read("quarantine")


# -- product matching and classification ----------------------------------------

def near_duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    """Groups of products whose names and descriptions are nearly the same."""
    from vitrina.operators import similarity
    c = _catalog(spark, root)
    return similarity.near_duplicate_products(c.product, c.page)


def near_duplicate_groups_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Groups of product texts that share four fifths of their word triples or more."""
    from vitrina.operators import similarity
    texts = spark.read.parquet(f"{root.rstrip('/')}/product_text.parquet")
    return similarity.similar_text_groups(similarity.product_text(texts)) \
        .select("id", "group_id", F.col("members").cast("bigint").alias("members"))


def product_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Category predictions for every labelled product; a fifth is held out."""
    from vitrina.operators import classify
    c = _catalog(spark, root)
    _, predictions = classify.train_and_predict(
        classify.labelled_products(c.product, c.page, c.category))
    return predictions


def product_text_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category that each product text's wording suggests, beside its own, to find misplaced products."""
    from vitrina.operators import classify
    texts = spark.read.parquet(f"{root.rstrip('/')}/product_text.parquet")
    return classify.train_and_predict(classify.labelled_texts(texts))[1]
