"""Profiling and exploration: counts, distributions, correlations, top rows.

Every operator here is one scan plus at most one aggregate with map-side
partial aggregation, so the shuffle carries group partials, never rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.features import family_size


def _present(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def table_profile(df: DataFrame) -> DataFrame:
    """Row count, and type and present-value count per column, in table order.

    One aggregate computes every count; the single result row is unpivoted
    on the executors.  A NaN in a floating column counts as missing.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_present(F.col(f"`{f.name}`"), f.dataType)).alias(f"__c{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__c{i}").cast("bigint").alias("non_null"),
            F.col("__rows").cast("bigint").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def grouped_value_counts(df: DataFrame, key: Column, key_name: str, value: str) -> DataFrame:
    """Counts per ``(key, value)`` pair that occurs; rows with a NULL key or value are dropped."""
    return (
        df.select(key.alias(key_name), F.col(value))
        .where(F.col(key_name).isNotNull() & F.col(value).isNotNull())
        .groupBy(key_name, value)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def family_label_counts(train: DataFrame) -> DataFrame:
    """Label counts per raw family size (siblings/spouses plus parents/children)."""
    return grouped_value_counts(train, family_size(F.col("sibsp"), F.col("parch")), "sibsp_parch", "survived")


def declared_value_counts(df: DataFrame, column: str, levels) -> DataFrame:
    """Rows per declared level of ``column``, zero for an empty level.

    Conditional counts in one aggregate, unpivoted to one row per level:
    no join against a level table and no shuffle of rows.
    """
    agg = df.agg(*[F.count(F.when(F.col(column) == F.lit(lv), 1)).alias(f"__n{i}") for i, lv in enumerate(levels)])
    entries = [
        F.struct(F.lit(lv).alias(column), F.col(f"__n{i}").cast("bigint").alias("rows"))
        for i, lv in enumerate(levels)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _rate_columns(label: str = "survived"):
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("positive"),
    ]


def label_distribution(train: DataFrame, fare_width: float = 10.0, label: str = "survived") -> DataFrame:
    """Label counts and positive rate along fare (buckets of ``fare_width``) and family size."""
    fare_bucket = (F.floor(F.col("fare") / F.lit(fare_width)) * F.lit(fare_width)).cast("double")
    family_bucket = family_size(F.col("sibsp"), F.col("parch")).cast("double")
    stacked = train.select(
        F.col(label),
        F.explode(
            F.array(
                F.struct(F.lit("fare").alias("dimension"), fare_bucket.alias("bucket")),
                F.struct(F.lit("family").alias("dimension"), family_bucket.alias("bucket")),
            )
        ).alias("d"),
    ).select("d.dimension", "d.bucket", label)
    return (
        stacked.groupBy("dimension", "bucket")
        .agg(*_rate_columns(label))
        .withColumn("positive_rate", F.col("positive") / F.col("rows"))
    )


def faceted_distribution(train: DataFrame, age_width: float = 5.0, fare_width: float = 10.0, label: str = "survived") -> DataFrame:
    """Label counts by age within class and sex, and by fare within sex for class 3.

    Both facets come from one scan: each row is routed to the facets it
    belongs to with an array of structs and a single grouped aggregate.
    """
    age_bucket = (F.floor(F.col("age") / F.lit(age_width)) * F.lit(age_width)).cast("double")
    fare_bucket = (F.floor(F.col("fare") / F.lit(fare_width)) * F.lit(fare_width)).cast("double")
    facets = F.array(
        F.struct(
            F.lit("age_by_class_sex").alias("facet"),
            F.col("pclass").alias("pclass"),
            F.col("sex").alias("sex"),
            age_bucket.alias("bucket"),
        ),
        F.when(
            F.col("pclass") == 3,
            F.struct(
                F.lit("fare_by_sex_class3").alias("facet"),
                F.lit(3).alias("pclass"),
                F.col("sex").alias("sex"),
                fare_bucket.alias("bucket"),
            ),
        ),
    )
    routed = train.select(F.col(label), F.explode(F.filter(facets, lambda s: s.isNotNull())).alias("f"))
    return (
        routed.select("f.facet", "f.pclass", "f.sex", "f.bucket", label)
        .groupBy("facet", "pclass", "sex", "bucket")
        .agg(*_rate_columns(label))
    )


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each partition
    keeps its own k best rows and only those are merged.
    """
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    from pyspark.sql import Window

    return best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def correlation_matrix(encoded: DataFrame, names, vector: str = "x", weight: str | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of positions of a sparse vector column.

    ``encoded`` holds an ``array<double>`` column ``vector`` whose positions
    are labelled by ``names``.  Each row emits only the pairs of its non-zero
    positions (a one-hot row with six features emits at most 36), and one
    grouped aggregate with map-side combining sums them, so the shuffle
    carries at most d*d partial sums per task.  A constant column gives NULL
    (``try_divide``), never a division error; r(a, a) is 1 for a
    non-constant column and every r is clipped to [-1, 1].
    """
    spark = encoded.sparkSession
    names = list(names)
    d = len(names)
    # Identical vectors are merged first (one partially aggregated group-by),
    # so the pair expansion below runs once per distinct vector, weighted.
    # A caller holding already-merged rows passes their multiplicity as ``weight``.
    if weight is None:
        weighted = encoded.groupBy(F.col(vector).alias("__v")).agg(F.count(F.lit(1)).cast("double").alias("__w"))
    else:
        weighted = encoded.select(F.col(vector).alias("__v"), F.col(weight).cast("double").alias("__w"))
    n = float(weighted.agg(F.sum("__w")).first()[0] or 0.0)
    nz = F.filter(
        F.transform(F.col("__v"), lambda v, i: F.struct(i.alias("pos"), v.alias("val"))),
        lambda e: e["val"] != 0,
    )
    rows = weighted.select(nz.alias("nz"), "__w")
    pairs = rows.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("nz"),
                    lambda a: F.transform(
                        F.col("nz"),
                        lambda b: F.struct(
                            a["pos"].alias("a"), b["pos"].alias("b"), (a["val"] * b["val"] * F.col("__w")).alias("p")
                        ),
                    ),
                )
            )
        ).alias("e")
    ).select("e.*")
    co = pairs.groupBy("a", "b").agg(F.sum("p").alias("sab"))
    sums = (
        rows.select(F.explode("nz").alias("e"), "__w")
        .groupBy(F.col("e.pos").alias("j"))
        .agg(F.sum(F.col("e.val") * F.col("__w")).alias("s"))
    )
    grid = spark.createDataFrame([(j, k, names[j], names[k]) for j in range(d) for k in range(d)], "a int, b int, na string, nb string")
    diag = co.where(F.col("a") == F.col("b")).select(F.col("a").alias("j"), F.col("sab").alias("sq"))
    stats = sums.join(diag, "j", "full_outer").select("j", F.coalesce("s", F.lit(0.0)).alias("s"), F.coalesce("sq", F.lit(0.0)).alias("sq"))
    sa = stats.select(F.col("j").alias("a"), F.col("s").alias("sa"), F.col("sq").alias("qa"))
    sb = stats.select(F.col("j").alias("b"), F.col("s").alias("sb"), F.col("sq").alias("qb"))
    # grid, co and stats all hold at most d*d rows: the join sides are parameter-sized.
    joined = (
        grid.join(co, ["a", "b"], "left")
        .join(F.broadcast(sa), "a", "left")
        .join(F.broadcast(sb), "b", "left")
        .fillna(0.0, subset=["sab", "sa", "qa", "sb", "qb"])
    )
    nn = F.lit(n)
    var_a = nn * F.col("qa") - F.col("sa") * F.col("sa")
    var_b = nn * F.col("qb") - F.col("sb") * F.col("sb")
    cov = nn * F.col("sab") - F.col("sa") * F.col("sb")
    denom = F.sqrt(var_a * var_b)
    r = F.when(
        (var_a > 0) & (var_b > 0),
        F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cov, denom)))
        ),
    )
    return joined.select(F.col("na").alias("a"), F.col("nb").alias("b"), r.cast("double").alias("r"))
