"""The shop-import feed: 39 text columns per row, ordered for the importer.

For each requested category the feed has three preamble rows (column labels
and two placeholder rows), then for every product of the category, by
product id: a parent row summarising the product, one variant row per size
(by raw size value in binary order; one empty variant when the product has no
sizes) and an all-empty separator row.

Plan: sizes are gathered per product (a product's size list is printed whole
in its parent row anyway), joined once to the product rows of the requested
categories, and every product expands into its parent, variant and separator
rows with a single ``explode``; all columns are built-in expressions.  Rows
carry ``category_id``, ``product_id`` (NULL in the preamble) and ``row_seq``
(preamble 0-2; parent 0, variants 1..n, separator n+1), which order the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.prices import convert_price
from vitrina.functions.text import (availability_flag, keywords, option_set,
                                    sales_summary, sanitize_quotes, variant_label)

# Column labels of the shop's import format, in file order (39 columns).
HEADER_LABELS = (
    "Наименование", "Наименование артикула", "Код артикула", "Валюта", "Цена",
    "Доступен для заказа", "Зачеркнутая цена", "Закупочная цена", "В наличии",
    "Основной артикул", "В наличии @Склад в Москве", "В наличии @Склад в Европе",
    "Краткое описание", "Описание", "Наклейка", "Статус", "Тип товаров", "Теги",
    "Облагается налогом", "Заголовок", "META Keywords", "META Description",
    "Ссылка на витрину", "Адрес видео на YouTube или Vimeo", "Дополнительные параметры",
    "Производитель", "Бренд", "Подходящие модели автомобилей", "Вес",
    "Страна происхождения", "Пол", "Цвет", "Материал", "Материал подошвы", "Уровень",
    "Максимальный вес пользователя", "Размер", "Изображения", "Изображения",
)
# Our names for the 39 columns, in the same order.
FEED_COLUMNS = (
    "name", "sku_name", "sku_code", "currency", "price", "orderable", "compare_price",
    "purchase_price", "in_stock", "main_sku", "stock_moscow", "stock_europe", "summary",
    "description", "badge", "status", "product_type", "tags", "taxable", "title",
    "meta_keywords", "meta_description", "storefront_url", "video_url", "extra_params",
    "manufacturer", "brand", "vehicle_models", "weight", "origin_country", "gender",
    "color", "material", "sole_material", "level", "max_user_weight", "size",
    "image_front", "image_back",
)
# Placeholder rows after the labels: (column 1, column 23) of rows 2 and 3.
PLACEHOLDER_ROWS = (("<Категория>", "<Ссылка на категорию>"),
                    ("<Подкатегория>", "<Ссылка на подкатегорию>"))
# Fixed cell values of product rows.
CURRENCY = "RUB"
PRODUCT_TYPE = "Одежда"
STATUS_VISIBLE = "1"

ORDER_KEYS = ("category_id", "product_id", "row_seq")


def category_products(product: DataFrame, page: DataFrame) -> DataFrame:
    """Products with the category of their page; no ``is_done`` filter."""
    pages = page.select(F.col("id").alias("page_id"), "category_id")
    return product.join(pages, "page_id", "inner")


def sizes_per_product(size: DataFrame, by_id: bool = False) -> DataFrame:
    """(product_id, sizes): a product's sizes ordered by raw value, NULLs last.

    With ``by_id``, equal values are ordered by the size's id.
    """
    entry = F.struct(F.col("value").isNull().alias("missing"), F.col("value").alias("value"),
                     *([F.col("id")] if by_id else []), F.col("available").alias("available"))
    sizes = F.sort_array(F.collect_list(entry))
    if by_id:
        sizes = F.transform(sizes, lambda s: s.dropFields("id"))
    return size.groupBy("product_id").agg(sizes.alias("sizes"))


def product_stock(sizes: Column) -> Column:
    """Parent stock: 1 per available named size, 1 per unnamed size, 1 without sizes."""
    counted = F.aggregate(
        sizes, F.lit(0).cast("bigint"),
        lambda acc, s: acc + F.when(F.coalesce(s["value"], F.lit("")) == "", 1)
        .when(s["available"], 1).otherwise(0).cast("bigint"))
    return F.when(F.coalesce(F.size(sizes), F.lit(0)) <= 0, F.lit(1).cast("bigint")).otherwise(counted)


def size_list(sizes: Column) -> Column:
    """Quote-sanitised size labels sorted by code point, joined with ','."""
    labels = F.transform(sizes, lambda s: F.translate(F.coalesce(s["value"], F.lit("")), '"', "'"))
    return F.coalesce(F.array_join(F.sort_array(labels), ","), F.lit(""))


def product_facts(product: DataFrame, page: DataFrame, size: DataFrame,
                  course: float | Column = 1.0, margin: float | Column = 0.0) -> DataFrame:
    """One row per product with an existing page: the values its feed rows share."""
    return facts_of(category_products(product, page), size, course, margin)


def facts_of(prods: DataFrame, size: DataFrame, course: float | Column = 1.0,
             margin: float | Column = 0.0, carry: tuple[str, ...] = (), by_size_id: bool = False) -> DataFrame:
    """Feed values of product rows that already carry their ``category_id``.

    ``course`` and ``margin`` may be columns of ``prods`` (one export request
    per row); ``carry`` names further columns to keep.  ``by_size_id`` orders
    equal size values by id.
    """
    joined = prods.join(sizes_per_product(size, by_size_id).withColumnRenamed("product_id", "id"), "id", "left")
    price, price_error = convert_price("price_cleaned", course, margin)
    qname = sanitize_quotes("name")
    sizes = F.coalesce(F.col("sizes"), F.array().cast(
        "array<struct<missing:boolean,value:string,available:boolean>>"))
    return joined.select(
        *carry, "category_id", F.col("id").alias("product_id"),
        qname.alias("q_name"),
        sanitize_quotes("colors").alias("q_colors"),
        sanitize_quotes("description_html").alias("q_description_html"),
        sanitize_quotes("description_text").alias("q_description_text"),
        sanitize_quotes("name_url").alias("q_name_url"),
        sanitize_quotes("back_picture").alias("q_back_picture"),
        F.col("front_picture"), F.col("manufacturer"),
        price.alias("price"), price_error.alias("price_error"),
        keywords(qname).alias("tags"), sales_summary(qname).alias("summary"),
        product_stock(sizes).alias("stock"), size_list(sizes).alias("size_list"),
        sizes.alias("sizes"))


def feed_parent_rows(facts: DataFrame, gender: str | Column = "") -> DataFrame:
    gender = gender if isinstance(gender, Column) else F.lit(gender)
    return facts.select(
        "category_id", "product_id", F.col("q_name").alias("name"), "summary", "tags",
        "price", "stock", option_set("q_colors").alias("color"),
        option_set("size_list").alias("size"), F.col("front_picture").alias("image_front"),
        F.col("q_back_picture").alias("image_back"), gender.alias("gender"))


def _variants(facts: DataFrame) -> DataFrame:
    """One row per size (or one empty variant), numbered 1..n."""
    entries = F.when(F.size("sizes") > 0, F.col("sizes")).otherwise(
        F.array(F.struct(F.lit(True).alias("missing"), F.lit(None).cast("string").alias("value"),
                         F.lit(None).cast("boolean").alias("available"))))
    return facts.select("*", F.posexplode(entries).alias("_pos", "_size"))


def feed_variant_rows(facts: DataFrame) -> DataFrame:
    v = _variants(facts)
    value = F.translate(F.coalesce(F.col("_size.value"), F.lit("")), '"', "'")
    first = F.col("_pos") == 0
    return v.select(
        "category_id", "product_id", (F.col("_pos") + 1).cast("int").alias("row_seq"),
        variant_label(value, F.col("q_colors")).alias("sku_name"), "price",
        availability_flag(F.col("_size.available")).cast("int").alias("stock"),
        F.col("q_colors").alias("color"), value.alias("size"),
        F.when(first, F.col("front_picture")).otherwise(F.lit("")).alias("image_front"),
        F.when(first, F.col("q_back_picture")).otherwise(F.lit("")).alias("image_back"))


def _row_columns(kind: Column, seq: Column, value: Column, available: Column,
                 gender: Column) -> list[Column]:
    """The 39 feed cells for a parent, variant or separator row of one product."""
    parent, variant = kind == F.lit("parent"), kind == F.lit("variant")
    empty = F.lit("")

    def both(expr: Column) -> Column:
        return F.when(parent | variant, expr).otherwise(empty)

    def pick(for_parent: Column, for_variant: Column) -> Column:
        return F.when(parent, for_parent).when(variant, for_variant).otherwise(empty)

    flag = availability_flag(available).cast("string")
    stock = F.col("stock").cast("string")
    first = seq == F.lit(1)
    cells = {
        "name": both(F.col("q_name")),
        "sku_name": pick(empty, variant_label(value, F.col("q_colors"))),
        "currency": both(F.lit(CURRENCY)),
        "price": both(F.col("price")),
        "orderable": pick(stock, flag),
        "compare_price": both(F.lit("0")),
        "purchase_price": both(F.col("price")),
        "in_stock": pick(stock, flag),
        "stock_moscow": both(F.lit("0")),
        "stock_europe": pick(stock, flag),
        "summary": both(F.col("summary")),
        "description": both(F.col("q_description_html")),
        "status": both(F.lit(STATUS_VISIBLE)),
        "product_type": both(F.lit(PRODUCT_TYPE)),
        "tags": both(F.col("tags")),
        "title": both(F.col("q_name")),
        "meta_keywords": both(F.col("tags")),
        "meta_description": both(F.col("q_description_text")),
        "storefront_url": both(F.col("q_name_url")),
        "manufacturer": both(F.col("manufacturer")),
        "brand": both(F.col("manufacturer")),
        "gender": pick(gender, empty),
        "color": pick(option_set("q_colors"), F.col("q_colors")),
        "size": pick(option_set("size_list"), value),
        "image_front": pick(F.col("front_picture"),
                            F.when(first, F.col("front_picture")).otherwise(empty)),
        "image_back": pick(F.col("q_back_picture"),
                           F.when(first, F.col("q_back_picture")).otherwise(empty)),
    }
    return [cells.get(name, empty).alias(name) for name in FEED_COLUMNS]


def product_feed_rows(facts: DataFrame, gender: str | Column = "",
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Parent, variant and separator rows of every product, with order keys."""
    gender = gender if isinstance(gender, Column) else F.lit(gender)
    sizes = F.col("sizes")
    n = F.size(sizes)
    none = F.lit(None)

    def spec(kind: str, seq: Column, value: Column, available: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), seq.cast("int").alias("seq"),
                        value.cast("string").alias("value"),
                        available.cast("boolean").alias("available"))

    variants = F.when(n > 0, F.transform(
        sizes, lambda s, i: spec("variant", i + 1, F.translate(
            F.coalesce(s["value"], F.lit("")), '"', "'"), s["available"])
    )).otherwise(F.array(spec("variant", F.lit(1), F.lit(""), none)))
    rows = F.concat(F.array(spec("parent", F.lit(0), none, none)), variants,
                    F.array(spec("separator", F.greatest(n, F.lit(1)) + 1, none, none)))
    exploded = facts.select("*", F.explode(rows).alias("_r"))
    r = F.col("_r")
    return exploded.select(
        *carry, "category_id", "product_id", r["seq"].alias("row_seq"),
        *_row_columns(r["kind"], r["seq"], r["value"], r["available"], gender),
        F.when(r["kind"] == "separator", F.lit(False)).otherwise(F.col("price_error"))
        .alias("price_error"))


def preamble_rows(categories: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The three rows that open each category's feed (``categories`` has ``id``)."""
    def row(seq: int, cells: dict[int, str]) -> Column:
        values = [F.lit(cells.get(i, "")).alias(name) for i, name in enumerate(FEED_COLUMNS, 1)]
        return F.struct(F.lit(seq).alias("row_seq"), *values)

    header = row(0, dict(enumerate(HEADER_LABELS, 1)))
    rows = [header] + [row(k, {1: first, 23: link})
                       for k, (first, link) in enumerate(PLACEHOLDER_ROWS, 1)]
    out = categories.select(*carry, F.col("id").alias("category_id"), F.inline(F.array(*rows)))
    return out.select(*carry, "category_id", F.lit(None).cast("bigint").alias("product_id"),
                      "row_seq", *FEED_COLUMNS, F.lit(False).alias("price_error"))


def shop_feed(category: DataFrame, page: DataFrame, product: DataFrame, size: DataFrame,
              category_ids: DataFrame | None = None, gender: str | Column = "",
              course: float | Column = 1.0, margin: float | Column = 0.0) -> DataFrame:
    """The complete feed of the requested categories (all categories by default).

    Unknown ids and empty categories give their preamble only.
    Order the result by ``ORDER_KEYS`` (``product_id`` NULLs first).
    """
    wanted = category.select("id") if category_ids is None \
        else category_ids.select(F.col("category_id").alias("id"))
    categories = wanted.distinct()
    pages = page.join(categories.withColumnRenamed("id", "category_id"), "category_id", "left_semi")
    facts = product_facts(product, pages, size, course, margin)
    return feed_union(preamble_rows(categories), product_feed_rows(facts, gender))


def feed_union(preamble: DataFrame, product_rows: DataFrame) -> DataFrame:
    """All feed rows, duplicates kept; ``ORDER_KEYS`` put them in file order."""
    return preamble.unionByName(product_rows)


def ordered(feed: DataFrame) -> DataFrame:
    return feed.orderBy(F.col("category_id"), F.col("product_id").asc_nulls_first(),
                        F.col("row_seq"))


def feed_row_counts(category: DataFrame, page: DataFrame, product: DataFrame,
                    size: DataFrame) -> DataFrame:
    """Products and feed rows per category, without building the feed."""
    sizes = size.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    prods = category_products(product.select("id", "page_id"), page) \
        .join(sizes.withColumnRenamed("product_id", "id"), "id", "left")
    per_category = prods.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(2 + F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))).alias("body"))
    joined = category.select(F.col("id").alias("category_id")).join(
        per_category, "category_id", "left")
    return joined.select(
        "category_id", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        (3 + F.coalesce("body", F.lit(0))).cast("bigint").alias("rows"))


FEED_ROW_COUNTS_SQL = """
WITH s AS (SELECT product_id, count(*) AS n FROM size GROUP BY product_id),
     p AS (SELECT g.category_id, count(*) AS products, sum(2 + greatest(coalesce(s.n, 0), 1)) AS body
           FROM product r JOIN page g ON g.id = r.page_id LEFT JOIN s ON s.product_id = r.id
           GROUP BY g.category_id)
SELECT c.id AS category_id, CAST(coalesce(p.products, 0) AS BIGINT) AS products,
       CAST(3 + coalesce(p.body, 0) AS BIGINT) AS rows
FROM category c LEFT JOIN p ON p.category_id = c.id
"""


def product_size_summary(product: DataFrame, size: DataFrame) -> DataFrame:
    """Per product: size rows, variant rows, parent stock and the sorted size list."""
    joined = product.select("id").join(
        sizes_per_product(size).withColumnRenamed("product_id", "id"), "id", "left")
    sizes = F.coalesce(F.col("sizes"), F.array().cast(
        "array<struct<missing:boolean,value:string,available:boolean>>"))
    count = F.size(sizes).cast("bigint")
    return joined.select("id", count.alias("sizes"),
                         F.greatest(count, F.lit(1).cast("bigint")).alias("variants"),
                         product_stock(sizes).alias("stock"), size_list(sizes).alias("size_list"))


PRODUCT_SIZE_SUMMARY_SQL = """
SELECT p.id, count(s.product_id) AS sizes, greatest(count(s.product_id), 1) AS variants,
       CAST(CASE WHEN count(s.product_id) = 0 THEN 1
            ELSE sum(CASE WHEN s.value = '' OR s.value IS NULL THEN 1 WHEN s.available THEN 1 ELSE 0 END)
       END AS BIGINT) AS stock,
       coalesce(array_to_string(list_sort(list(replace(coalesce(s.value, ''), '"', '''')) FILTER (WHERE s.product_id IS NOT NULL)), ','), '') AS size_list
FROM product p LEFT JOIN size s ON s.product_id = p.id
GROUP BY p.id
"""


def _q(expr: str) -> str:
    """SQL text replacing double quotes with single quotes."""
    return f"replace({expr}, '\"', '''')"


def feed_parent_rows_sql(price_sql: str, gender: str) -> str:
    """Reference SQL of the parent-row values; ``price_sql`` reprices ``price_cleaned``."""
    return f"""
WITH s AS (
  SELECT product_id, count(*) AS n,
         sum(CASE WHEN value = '' THEN 1 WHEN available THEN 1 ELSE 0 END) AS stock,
         array_to_string(list_sort(list({_q("value")})), ',') AS labels
  FROM size GROUP BY product_id)
SELECT g.category_id, p.id AS product_id, {_q("p.name")} AS name,
       'Купить ' || {_q("p.name")} AS summary,
       replace({_q("p.name")}, ' ', ', ') AS tags,
       ({price_sql}) AS price,
       CAST(CASE WHEN s.n IS NULL THEN 1 ELSE s.stock END AS BIGINT) AS stock,
       replace('<{{' || {_q("p.colors")} || '}}>', '<{{}}>', '') AS color,
       replace('<{{' || coalesce(s.labels, '') || '}}>', '<{{}}>', '') AS size,
       p.front_picture AS image_front, {_q("p.back_picture")} AS image_back,
       '{gender}' AS gender
FROM product p JOIN page g ON g.id = p.page_id LEFT JOIN s ON s.product_id = p.id
"""


def feed_variant_rows_sql(price_sql: str) -> str:
    """Reference SQL of the variant-row values; ``price_sql`` reprices ``price_cleaned``."""
    return f"""
WITH v AS (
  SELECT g.category_id, p.id AS product_id, p.colors, p.front_picture, p.back_picture,
         ({price_sql}) AS price, s.value, s.available,
         row_number() OVER (PARTITION BY p.id ORDER BY s.value NULLS LAST) AS row_seq
  FROM product p JOIN page g ON g.id = p.page_id LEFT JOIN size s ON s.product_id = p.id)
SELECT category_id, product_id, CAST(row_seq AS INTEGER) AS row_seq,
       trim(coalesce({_q("value")}, '') || ', ' || {_q("colors")}, ', ') AS sku_name,
       price, CAST(CASE WHEN available THEN 1 ELSE 0 END AS INTEGER) AS stock,
       {_q("colors")} AS color, coalesce({_q("value")}, '') AS size,
       CASE WHEN row_seq = 1 THEN front_picture ELSE '' END AS image_front,
       CASE WHEN row_seq = 1 THEN {_q("back_picture")} ELSE '' END AS image_back
FROM v
"""


def _row_sql(cells: dict[str, str]) -> str:
    merged = {c: "''" for c in FEED_COLUMNS}
    merged.update(cells)
    return ", ".join(f"{merged[c]} AS {c}" for c in FEED_COLUMNS)


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _feed_rows_sql(gender_sql: str) -> tuple[str, list[str], str, str, str]:
    """SQL select lists of the header, placeholder, parent, variant and separator rows.

    Parent and variant lists read the columns of the ``pr``/``va`` relations
    built by the feed SQL below; ``gender_sql`` is the gender expression.
    """
    header = _row_sql({c: _literal(label) for c, label in zip(FEED_COLUMNS, HEADER_LABELS)})
    placeholders = [_row_sql({FEED_COLUMNS[0]: _literal(first), FEED_COLUMNS[22]: _literal(link)})
                    for first, link in PLACEHOLDER_ROWS]
    shared = {
        "name": "qname", "currency": f"'{CURRENCY}'", "price": "price", "compare_price": "'0'",
        "purchase_price": "price", "stock_moscow": "'0'", "summary": "'Купить ' || qname",
        "description": _q("description_html"), "status": f"'{STATUS_VISIBLE}'",
        "product_type": f"'{PRODUCT_TYPE}'", "tags": "replace(qname, ' ', ', ')",
        "title": "qname", "meta_keywords": "replace(qname, ' ', ', ')",
        "meta_description": _q("description_text"), "storefront_url": _q("name_url"),
        "manufacturer": "manufacturer", "brand": "manufacturer",
    }
    parent = _row_sql(dict(shared, orderable="stock", in_stock="stock", stock_europe="stock",
                           gender=gender_sql,
                           color="replace('<{' || qcolors || '}>', '<{}>', '')",
                           size="replace('<{' || labels || '}>', '<{}>', '')",
                           image_front="front_picture", image_back=_q("back_picture")))
    flag = "CAST(CASE WHEN available THEN 1 ELSE 0 END AS VARCHAR)"
    variant = _row_sql(dict(shared, sku_name="trim(v || ', ' || qcolors, ', ')", orderable=flag,
                            in_stock=flag, stock_europe=flag, color="qcolors", size="v",
                            image_front="CASE WHEN row_seq = 1 THEN front_picture ELSE '' END",
                            image_back=f"CASE WHEN row_seq = 1 THEN {_q('back_picture')} ELSE '' END"))
    return header, placeholders, parent, variant, _row_sql({})


_SIZES_SQL = f"""
  SELECT product_id, count(*) AS n,
         sum(CASE WHEN value = '' THEN 1 WHEN available THEN 1 ELSE 0 END) AS stock,
         array_to_string(list_sort(list({_q("value")})), ',') AS labels
  FROM size GROUP BY product_id"""

_PRODUCT_SQL = f"""g.category_id, p.id AS product_id, {_q("p.name")} AS qname,
         {_q("p.colors")} AS qcolors, p.description_html, p.description_text, p.name_url,
         p.front_picture, p.back_picture, p.manufacturer,
         CAST(CASE WHEN s.n IS NULL THEN 1 ELSE s.stock END AS VARCHAR) AS stock,
         coalesce(s.labels, '') AS labels, coalesce(s.n, 0) AS n"""


def shop_feed_sql(price_sql: str, error_sql: str, gender: str) -> str:
    """Reference SQL of the whole feed of every category, with its order keys.

    ``price_sql`` and ``error_sql`` reprice ``p.price_cleaned`` and flag a
    price that cannot be repriced.
    """
    header, placeholders, parent, variant, blank = _feed_rows_sql(_literal(gender))
    return f"""
WITH s AS ({_SIZES_SQL}),
pr AS (
  SELECT {_PRODUCT_SQL}, ({price_sql}) AS price, ({error_sql}) AS price_error
  FROM product p JOIN page g ON g.id = p.page_id LEFT JOIN s ON s.product_id = p.id
  WHERE g.category_id IN (SELECT id FROM category)),
va AS (
  SELECT pr.*, coalesce({_q("z.value")}, '') AS v, z.available,
         row_number() OVER (PARTITION BY pr.product_id ORDER BY z.value NULLS LAST) AS row_seq
  FROM pr LEFT JOIN size z ON z.product_id = pr.product_id)
SELECT DISTINCT c.id AS category_id, CAST(NULL AS BIGINT) AS product_id, 0 AS row_seq, {header},
       false AS price_error
FROM category c
UNION ALL SELECT DISTINCT c.id, CAST(NULL AS BIGINT), 1, {placeholders[0]}, false FROM category c
UNION ALL SELECT DISTINCT c.id, CAST(NULL AS BIGINT), 2, {placeholders[1]}, false FROM category c
UNION ALL SELECT category_id, product_id, 0, {parent}, price_error FROM pr
UNION ALL SELECT category_id, product_id, CAST(row_seq AS INTEGER), {variant}, price_error FROM va
UNION ALL SELECT category_id, product_id, CAST(greatest(n, 1) + 1 AS INTEGER), {blank}, false FROM pr
"""


def request_feed_sql(requests_sql: str, price_sql: str, error_sql: str) -> str:
    """Reference SQL of the feeds of export requests.

    ``requests_sql`` yields (request_no, category_id, gender, course, margin)
    of servable requests; ``price_sql``/``error_sql`` reprice
    ``p.price_cleaned`` with the request's ``r.course`` and ``r.margin``.
    """
    header, placeholders, parent, variant, blank = _feed_rows_sql("req_gender")
    return f"""
WITH r AS ({requests_sql}),
s AS ({_SIZES_SQL}),
pr AS (
  SELECT r.request_no, r.gender AS req_gender, {_PRODUCT_SQL},
         ({price_sql}) AS price, ({error_sql}) AS price_error
  FROM r JOIN page g ON g.category_id = r.category_id JOIN product p ON p.page_id = g.id
  LEFT JOIN s ON s.product_id = p.id),
va AS (
  SELECT pr.*, coalesce({_q("z.value")}, '') AS v, z.available,
         row_number() OVER (PARTITION BY pr.request_no, pr.product_id
                            ORDER BY z.value NULLS LAST) AS row_seq
  FROM pr LEFT JOIN size z ON z.product_id = pr.product_id)
SELECT request_no, category_id, CAST(NULL AS BIGINT) AS product_id, 0 AS row_seq, {header},
       false AS price_error
FROM r
UNION ALL SELECT request_no, category_id, CAST(NULL AS BIGINT), 1, {placeholders[0]}, false FROM r
UNION ALL SELECT request_no, category_id, CAST(NULL AS BIGINT), 2, {placeholders[1]}, false FROM r
UNION ALL SELECT request_no, category_id, product_id, 0, {parent}, price_error FROM pr
UNION ALL SELECT request_no, category_id, product_id, CAST(row_seq AS INTEGER), {variant},
                 price_error FROM va
UNION ALL SELECT request_no, category_id, product_id, CAST(greatest(n, 1) + 1 AS INTEGER), {blank},
                 false FROM pr
"""
