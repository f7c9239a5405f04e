"""Publishing: route requests, gate them on the store, resolve additions,
retire removed files and apply every admitted publish to the catalog.

A batch of publishes is applied set-wise, not one publish at a time. Each
admitted publish contributes, per catalog key it touches, one *event*: it
removes the row, sets it to new content, or both (a removal followed by a
re-addition in the same publish). Publishes apply in ``requested_at``, then
``publish_id`` order, so the state of a key after the batch is the effect of
its last event, and the state a publish saw is the effect of the event before
it. Both come from one window per catalog key over the (small) event table
and the catalog rows it touches; the untouched bulk of the catalog passes
through an anti join that is broadcast when the event side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pkgvault.functions import arch_rank, channel_rank, flag, is_package_file, list_tokens
from pkgvault.schemas import ARCHES, CATALOG_COLUMNS, CATALOG_KEY, PARTITION_KEY
from pkgvault.operators.sketches import QUANTILE_ACCURACY
from pkgvault.session import stored
from pkgvault.sources.change_lists import added_tokens, removed_tokens

#: The build platform whose repositories keep debug packages apart.
DEBUG_SPLIT_PLATFORM = "orbit-server7"
#: A package goes to the debug repository when its name contains this text.
DEBUG_MARKER = "debuginfo"
#: Verdicts of the publish gate.
ADMITTED, MIRROR_BUSY, MISSING_ARTIFACTS = "admitted", "mirror_busy", "missing_artifacts"
#: Journal actions.
ADDED, REPLACED, REMOVED = "added", "replaced", "removed"
#: Consecutive publishes per ordering bucket when sequencing the events of
#: one catalog key: the most rows a window over one key ever holds.
ORDER_BUCKET = 4096


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog's distinct rows over its identifying columns."""
    return catalog.select(*CATALOG_COLUMNS).distinct()


def route_channel(requests: DataFrame,
                  debug_platform: str = DEBUG_SPLIT_PLATFORM) -> DataFrame:
    """Target, channel, debug split and signing of each publish request.

    Flags are on only for the exact text ``true``. The channel is
    ``testing`` if testing, else ``updates`` if released, else ``release``.
    Testing turns off both the debug split and signing; signing also needs a
    key. Keeps ``mirror_locked`` and ``requested_at`` for the gate and the
    apply order.
    """
    testing = flag("testing")
    return requests.select(
        "publish_id",
        F.col("save_to_platform").alias("tree"),
        F.col("repository_name").alias("repo"),
        F.when(testing, F.lit("testing"))
         .when(flag("released"), F.lit("updates"))
         .otherwise(F.lit("release")).alias("channel"),
        (F.col("build_for_platform").eqNullSafe(F.lit(debug_platform)) & ~testing)
        .alias("use_debug"),
        (~testing & F.coalesce(F.col("key_present"), F.lit(False))).alias("sign"),
        flag("is_container").alias("is_container"),
        flag("regenerate_metadata").alias("regenerate"),
        F.coalesce(F.col("mirror_locked"), F.lit(False)).alias("mirror_locked"),
        "requested_at",
        "save_to_platform",
        "repository_name",
    )


def is_debug_package(name, use_debug) -> Column:
    """With the split on, a header name containing ``debuginfo`` goes to debug."""
    name = F.col(name) if isinstance(name, str) else name
    use_debug = F.col(use_debug) if isinstance(use_debug, str) else use_debug
    return use_debug & F.coalesce(name.contains(DEBUG_MARKER), F.lit(False))


def route_debug(requests: DataFrame, change_lists: DataFrame, store: DataFrame,
                debug_platform: str = DEBUG_SPLIT_PLATFORM) -> DataFrame:
    """Resolve each added hash to its package and choose debug or main.

    One row per ``(publish_id, arch, pos)`` whose token is a stored hash.
    With the debug split on, files that are not packages are dropped.
    """
    routed = route_channel(requests, debug_platform).select("publish_id", "use_debug")
    tokens = added_tokens(change_lists).join(routed, "publish_id")
    resolved = tokens.join(
        store.select(F.col("sha1").alias("token"), "fullname", "name"), "token")
    return (resolved
            .where(~F.col("use_debug") | is_package_file("fullname"))
            .select("publish_id", "arch", "pos", F.col("token").alias("sha1"),
                    "fullname", "name",
                    is_debug_package("name", "use_debug").alias("is_debug")))


def missing_artifacts(change_lists: DataFrame, store: DataFrame) -> DataFrame:
    """Every added token the store does not hold, exactly compared.

    One row per ``(publish_id, arch, pos)``; not only the first miss.
    """
    return (added_tokens(change_lists)
            .join(store.select(F.col("sha1").alias("token")), "token", "left_anti")
            .select("publish_id", "arch", "pos", F.col("token").alias("sha1")))


def admit_publishes(requests: DataFrame, change_lists: DataFrame, store: DataFrame,
                    debug_platform: str = DEBUG_SPLIT_PLATFORM) -> DataFrame:
    """The all-or-nothing gate, with routing columns kept.

    ``mirror_busy`` first, then ``missing_artifacts`` if any added token is
    unknown (one miss rejects every architecture of the publish), else
    ``admitted``. A publish without lists is admitted.
    """
    missing = (missing_artifacts(change_lists, store)
               .groupBy("publish_id").agg(F.count_distinct(F.struct("arch", "pos")).alias("n_missing")))
    routed = route_channel(requests, debug_platform)
    gated = routed.join(missing, "publish_id", "left").fillna(0, ["n_missing"])
    verdict = (F.when(F.col("mirror_locked"), F.lit(MIRROR_BUSY))
               .when(F.col("n_missing") > 0, F.lit(MISSING_ARTIFACTS))
               .otherwise(F.lit(ADMITTED)))
    # one row per request, read by every later step of a publish batch
    return stored(gated.withColumn("verdict", verdict))


def admitted_only(gated: DataFrame) -> DataFrame:
    return gated.where(F.col("verdict") == ADMITTED)


def resolve_additions(gated: DataFrame, change_lists: DataFrame,
                      store: DataFrame) -> DataFrame:
    """Named catalog rows that admitted publishes add.

    One row per ``(publish_id, arch, fullname)``; if several tokens of one
    list resolve to the same file name, the one at the greatest position
    wins. With the debug split on, non-package files are dropped.
    """
    targets = admitted_only(gated).select("publish_id", "tree", "repo", "channel",
                                          "use_debug", "requested_at")
    tokens = added_tokens(change_lists).join(targets, "publish_id")
    resolved = (tokens
                .join(store.select(F.col("sha1").alias("token"), "fullname", "name"),
                      "token")
                .where(~F.col("use_debug") | is_package_file("fullname")))
    winner = F.max_by(F.struct(F.col("token").alias("sha1"), "name"), "pos")
    picked = (resolved
              .groupBy("publish_id", "arch", "fullname", "tree", "repo", "channel",
                       "use_debug", "requested_at")
              .agg(winner.alias("w")))
    return picked.select(
        "publish_id", "tree", "repo",
        is_debug_package("w.name", "use_debug").alias("is_debug"),
        "arch", "channel", "fullname", F.col("w.sha1").alias("sha1"),
        F.col("w.name").alias("name"), "requested_at")


def removal_targets(gated: DataFrame, change_lists: DataFrame) -> DataFrame:
    """Catalog keys named by the ``old`` lists of admitted publishes.

    A name is removed from the main partition, and from its debug twin only
    when the publish's debug split is on.
    """
    targets = admitted_only(gated).select("publish_id", "tree", "repo", "channel",
                                          "use_debug", "requested_at")
    tokens = removed_tokens(change_lists).join(targets, "publish_id")
    flags = F.when(F.col("use_debug"), F.array(F.lit(False), F.lit(True))) \
             .otherwise(F.array(F.lit(False)))
    return (tokens
            .select("publish_id", "requested_at", "tree", "repo",
                    F.explode(flags).alias("is_debug"), "arch", "channel",
                    F.col("token").alias("fullname"))
            .distinct())


def retire_packages(gated: DataFrame, change_lists: DataFrame,
                    catalog: DataFrame) -> DataFrame:
    """Live catalog rows that admitted publishes remove by file name.

    Matched against the catalog as given; unknown names remove nothing. When
    several publishes name the same row, the one requested last (then the
    highest id) is reported.
    """
    targets = removal_targets(gated, change_lists)
    matched = distinct_catalog(catalog).join(targets, CATALOG_KEY)
    last = F.max_by("publish_id", F.struct("requested_at", "publish_id"))
    return (matched.groupBy(*CATALOG_COLUMNS).agg(last.alias("publish_id"))
            .select("publish_id", *CATALOG_COLUMNS))


def _events(gated: DataFrame, change_lists: DataFrame, store: DataFrame) -> DataFrame:
    """One row per admitted publish and catalog key it touches:
    ``removes`` (an old list names it) and ``new_sha1`` (null unless added)."""
    removals = (removal_targets(gated, change_lists)
                .select("publish_id", "requested_at", *CATALOG_KEY,
                        F.lit(True).alias("removes"),
                        F.lit(None).cast("string").alias("new_sha1"),
                        F.lit(False).alias("adds")))
    additions = (resolve_additions(gated, change_lists, store)
                 .select("publish_id", "requested_at", *CATALOG_KEY,
                         F.lit(False).alias("removes"),
                         F.col("sha1").alias("new_sha1"),
                         F.lit(True).alias("adds")))
    return (removals.unionByName(additions)
            .groupBy("publish_id", "requested_at", *CATALOG_KEY)
            .agg(F.max("removes").alias("removes"), F.max("adds").alias("adds"),
                 F.max_by("new_sha1", "adds").alias("new_sha1")))


def _base_rows(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """The live catalog rows of the keys the events touch, as a first
    pseudo-event (no publish) of each key."""
    touched = events.select(*CATALOG_KEY).distinct()
    # Copies go after the join, which has brought them together already.
    return (distinct_catalog(catalog.join(touched, CATALOG_KEY, "left_semi"))
            .select(F.lit(None).cast("long").alias("publish_id"),
                    F.lit(None).cast("timestamp").alias("requested_at"),
                    F.lit(-1).cast("long").alias("rank"),
                    *CATALOG_KEY,
                    F.lit(False).alias("removes"), F.lit(True).alias("adds"),
                    F.col("sha1").alias("new_sha1")))


def _after() -> Column:
    """State after an event: present with ``new_sha1`` if it adds, absent if
    it only removes."""
    return F.struct(F.col("adds").alias("present"),
                    F.when(F.col("adds"), F.col("new_sha1")).alias("sha1"))


def publish_order(gated: DataFrame) -> DataFrame:
    """``publish_id, rank``: the 0-based position of each admitted publish in
    apply order (``requested_at``, then ``publish_id``), without gaps.

    A distributed sort in which every sorted partition numbers its own rows;
    the partitions' row counts, one row per partition, give the offsets, so
    the only single-task step and the only broadcast are bounded by the
    number of partitions.
    """
    pubs = admitted_only(gated).select("publish_id", "requested_at")
    tagged = stored(pubs.orderBy("requested_at", "publish_id")
                    .select("publish_id", F.spark_partition_id().alias("part"),
                            F.monotonically_increasing_id().alias("mono")))
    counts = tagged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                            .alias("offset"))
    # monotonically_increasing_id is the partition index in the upper bits
    # and the row's number within its partition in the lower 33
    row_in_part = F.col("mono") - F.shiftleft(F.col("part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "part")
            .select("publish_id", (F.col("offset") + row_in_part).alias("rank")))


def _sequenced(catalog: DataFrame, events: DataFrame, order: DataFrame,
                          bucket_size: int = ORDER_BUCKET) -> DataFrame:
    """Events with the key's state before and after each, in apply order.

    The catalog rows of touched keys enter as a first pseudo-event (rank
    -1), so ``before`` of the first real event is the live row. Events of a
    key are ordered in buckets of ``bucket_size`` consecutive publishes: a
    window per key and bucket finds each event's predecessor inside the
    bucket, and a second window over one row per key and bucket carries the
    state across bucket boundaries. No window ever holds more than
    ``bucket_size`` events, however many publishes touch one key.
    """
    base = _base_rows(catalog, events).drop("requested_at")
    ranked = events.join(order, "publish_id").select(*base.columns)
    rows = (base.unionByName(ranked)
            .withColumn("after", _after())
            .withColumn("bucket", F.floor(F.col("rank") / F.lit(bucket_size))))
    in_bucket = Window.partitionBy(*CATALOG_KEY, "bucket").orderBy("rank")
    rows = (rows.withColumn("prev", F.lag("after").over(in_bucket))
            .withColumn("last_in_bucket", F.lead(F.lit(1)).over(in_bucket).isNull()))
    across = Window.partitionBy(*CATALOG_KEY).orderBy("bucket")
    # a bucket's end state is its last row's, already marked by the window
    ends = (rows.where(F.col("last_in_bucket"))
            .select(*CATALOG_KEY, "bucket",
                    F.lag("after").over(across).alias("carried"),
                    F.lead(F.lit(1)).over(across).isNull().alias("last_bucket")))
    return (rows.join(ends, [*CATALOG_KEY, "bucket"])
            .withColumn("before", F.coalesce("prev", "carried"))
            .withColumn("is_last", F.col("last_in_bucket") & F.col("last_bucket"))
            .drop("prev", "carried", "last_in_bucket", "last_bucket", "bucket"))


def apply_changes(catalog: DataFrame, gated: DataFrame, change_lists: DataFrame,
                  store: DataFrame,
                  bucket_size: int = ORDER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Apply every admitted publish: removals, then overwriting additions.

    Returns ``(new_catalog, journal)``. The journal holds, per publish and
    key, ``removed`` (old sha1) for a live row deleted and not re-added,
    ``replaced`` (old sha1) for a live row overwritten, and ``added`` (new
    sha1) for every addition.
    """
    # the event table grows with the change lists, not the catalog; it is
    # read twice while sequencing, and the sequence feeds both outputs
    events = stored(_events(gated, change_lists, store))
    seq = stored(_sequenced(catalog, events, publish_order(gated), bucket_size))

    final = (seq.where(F.col("is_last") & F.col("after.present"))
             .select(*CATALOG_KEY, F.col("after.sha1").alias("sha1")))
    touched = seq.select(*CATALOG_KEY).distinct()
    untouched = distinct_catalog(catalog.join(touched, CATALOG_KEY, "left_anti"))
    new_catalog = untouched.unionByName(final)

    real = seq.where(F.col("publish_id").isNotNull())
    live_before = F.coalesce(F.col("before.present"), F.lit(False))
    journal_rows = F.array_compact(F.array(
        F.when(F.col("adds") & live_before,
               F.struct(F.lit(REPLACED).alias("action"), F.col("before.sha1").alias("sha1"))),
        F.when(F.col("adds"),
               F.struct(F.lit(ADDED).alias("action"), F.col("new_sha1").alias("sha1"))),
        F.when(~F.col("adds") & F.col("removes") & live_before,
               F.struct(F.lit(REMOVED).alias("action"), F.col("before.sha1").alias("sha1"))),
    ))
    journal = (real.select("publish_id", *CATALOG_KEY, F.inline(journal_rows))
               .select("publish_id", "action", *CATALOG_KEY, "sha1"))
    return new_catalog, journal


def listed_arches(change_lists: DataFrame) -> DataFrame:
    """``publish_id, arch`` of every list that holds a token. List bodies are read
    where they lie and not shuffled."""
    return (change_lists.where(F.size(list_tokens("body")) > 0)
            .select("publish_id", "arch").distinct())


def touched_partitions(gated: DataFrame, change_lists: DataFrame,
                       catalog: DataFrame) -> DataFrame:
    """Partitions each admitted publish must re-index, with the mode.

    ``update``: each architecture with a non-empty list. ``full``
    (regenerate): every architecture, plus its main ``testing`` partition if
    the catalog has rows there; a container publish keeps only architectures
    with a non-empty list. With the debug split on, each non-testing
    partition adds its debug twin.
    """
    pubs = admitted_only(gated).select("publish_id", "tree", "repo", "channel",
                                       "use_debug", "regenerate", "is_container")
    listed = listed_arches(change_lists)
    every_arch = pubs.where(F.col("regenerate") & ~F.col("is_container")) \
        .select("publish_id", F.explode(F.array(*[F.lit(a) for a in ARCHES])).alias("arch"))
    arches = listed.join(pubs.select("publish_id"), "publish_id", "left_semi") \
        .unionByName(every_arch).distinct()
    base = arches.join(pubs, "publish_id").withColumn(
        "mode", F.when(F.col("regenerate"), F.lit("full")).otherwise(F.lit("update")))
    testing_parts = (catalog.where((F.col("channel") == "testing") & ~F.col("is_debug"))
                     .select("tree", "repo", "arch").distinct())
    with_testing = (base.where(F.col("regenerate"))
                    .join(testing_parts, ["tree", "repo", "arch"], "left_semi")
                    .withColumn("channel", F.lit("testing")))
    parts = base.unionByName(with_testing)
    flags = F.when(F.col("use_debug") & (F.col("channel") != "testing"),
                   F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (parts.select("publish_id", "tree", "repo", F.explode(flags).alias("is_debug"),
                         "arch", "channel", "mode")
            .distinct())


def container_view(gated: DataFrame, change_lists: DataFrame,
                   base_url: str = "http://mirror.example.test") -> DataFrame:
    """Endpoints advertised for each admitted container publish.

    One per architecture with a non-empty list, named
    ``container-<id>-<arch>``; the debug split adds a ``-debug`` twin that
    points at ``debug_<repo>``. Regeneration adds no architecture.
    """
    pubs = (admitted_only(gated).where(F.col("is_container"))
            .select("publish_id", "save_to_platform", "repository_name", "channel",
                    "use_debug"))
    listed = listed_arches(change_lists)
    rows = listed.join(pubs, "publish_id")
    flags = F.when(F.col("use_debug"), F.array(F.lit(False), F.lit(True))) \
             .otherwise(F.array(F.lit(False)))
    exploded = rows.select("*", F.explode(flags).alias("is_debug"))
    pid = F.col("publish_id").cast("string")
    name = F.concat(F.lit("container-"), pid, F.lit("-"), F.col("arch"),
                    F.when(F.col("is_debug"), F.lit("-debug")).otherwise(F.lit("")))
    repo_dir = F.concat(F.when(F.col("is_debug"), F.lit("debug_")).otherwise(F.lit("")),
                        F.col("repository_name"))
    url = F.concat_ws("/", F.lit(base_url.rstrip("/")), F.col("save_to_platform"),
                      F.lit("container"), pid, F.col("arch"), repo_dir, F.col("channel"))
    return exploded.select("publish_id", "arch", "is_debug", name.alias("name"),
                           url.alias("url"))


def publish_size_delta(journal: DataFrame, store: DataFrame) -> DataFrame:
    """Per publish and partition: files added, replaced and removed, the
    bytes the new content adds, the bytes of the old content it drops
    (replaced or removed) and the net change, from the journal of
    :func:`apply_changes` and the store's sizes.

    A hash the store does not know adds no bytes and is counted in
    ``n_unsized``. One aggregation per ``(publish, partition)``, combined
    map-side; the store join is on the hash.
    """
    sized = journal.join(store.select("sha1", "size_bytes"), "sha1", "left")
    added = F.col("action") == ADDED
    dropped = F.col("action").isin(REPLACED, REMOVED)
    size = F.coalesce(F.col("size_bytes"), F.lit(0))
    return (sized.groupBy("publish_id", *PARTITION_KEY)
            .agg(F.count_if(added).alias("n_added"),
                 F.count_if(F.col("action") == REPLACED).alias("n_replaced"),
                 F.count_if(F.col("action") == REMOVED).alias("n_removed"),
                 F.sum(F.when(added, size).otherwise(0)).cast("long").alias("bytes_added"),
                 F.sum(F.when(dropped, size).otherwise(0)).cast("long").alias("bytes_dropped"),
                 F.count_if(F.col("size_bytes").isNull()).alias("n_unsized"))
            .withColumn("net_bytes", F.col("bytes_added") - F.col("bytes_dropped")))


def publish_cost_outliers(pending: DataFrame, history: DataFrame, store: DataFrame,
                          quantile: float = 0.99, min_history: int = 5) -> DataFrame:
    """Pending publishes whose net byte change in a repository is larger (in
    either direction) than the repository's usual, for review before they run.

    ``pending`` holds :func:`publish_size_delta` rows of the batch;
    ``history`` is the publish journal. Each past publish's net change per
    ``(tree, repo)`` comes from its journal rows and the store's sizes; a
    repository with at least ``min_history`` past publishes gets the median
    and the ``quantile`` of their absolute net change from mergeable
    quantile summaries (no group is gathered into one task), and a pending
    publish is reported when its absolute net change exceeds that quantile.
    """
    net = ["publish_id", "tree", "repo"]
    now = pending.groupBy(*net).agg(F.sum("net_bytes").alias("net_bytes"))
    past = (publish_size_delta(history.distinct(), store)
            .groupBy(*net).agg(F.sum("net_bytes").alias("net_bytes")))
    q = F.percentile_approx(F.abs("net_bytes"), [0.5, quantile], QUANTILE_ACCURACY)
    usual = (past.groupBy("tree", "repo")
             .agg(F.count(F.lit(1)).alias("n_history"), q.alias("q"))
             .where(F.col("n_history") >= min_history)
             .select("tree", "repo", "n_history", F.col("q")[0].alias("usual_bytes"),
                     F.col("q")[1].alias("high_bytes")))
    return (now.join(usual, ["tree", "repo"])
            .where(F.abs("net_bytes") > F.col("high_bytes"))
            .select(*net, "net_bytes", "n_history", "usual_bytes", "high_bytes"))


def publish_report(gated: DataFrame, journal: DataFrame) -> DataFrame:
    """Per publish: verdict, missing tokens and the added, replaced and
    removed counts of its journal (zero for rejected publishes)."""
    counts = (journal.groupBy("publish_id").agg(
        F.count_if(F.col("action") == ADDED).alias("n_added"),
        F.count_if(F.col("action") == REPLACED).alias("n_replaced"),
        F.count_if(F.col("action") == REMOVED).alias("n_removed")))
    return (gated.select("publish_id", "verdict", "n_missing")
            .join(counts, "publish_id", "left")
            .fillna(0, ["n_added", "n_replaced", "n_removed"]))


def guarded_report(gated: DataFrame, index_results: DataFrame) -> DataFrame:
    """Per publish its ``state`` and exit code: ``rejected`` by the gate (1), ``undone``
    because indexing failed (the code of :func:`publish_outcomes`) or ``published`` (0)."""
    outcomes = publish_outcomes(index_results).where("needs_revert").select("publish_id", "exit_code")
    rejected = F.col("verdict") != ADMITTED
    return gated.join(outcomes, "publish_id", "left").select(
        "publish_id", "verdict",
        F.when(rejected, F.lit("rejected")).when(F.col("exit_code").isNotNull(), F.lit("undone"))
         .otherwise(F.lit("published")).alias("state"),
        F.when(rejected, F.lit(1)).otherwise(F.coalesce("exit_code", F.lit(0))).alias("exit_code"))


def _shiftright(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def dyadic_cover(lo: Column, hi: Column, levels: int) -> Column:
    """The aligned intervals whose disjoint union is exactly ``[lo, hi]``.

    An interval ``(level, idx)`` spans ``[idx * 2**level, (idx + 1) *
    2**level - 1]``. At most two intervals per level are needed, so a range
    of length ``n`` is covered by at most ``2 * log2(n)`` of them; ``levels``
    must exceed ``log2`` of the longest range. An empty range (``lo > hi``)
    gives an empty array.
    """
    def at(k):
        left = -_shiftright(-lo, k)            # ceil(lo / 2**k)
        right = _shiftright(hi + F.lit(1), k)  # floor((hi + 1) / 2**k)
        open_ = left < right
        return F.array(
            F.when(open_ & (left.bitwiseAND(F.lit(1)) == 1),
                   F.struct(k.alias("level"), left.alias("idx"))),
            F.when(open_ & (right.bitwiseAND(F.lit(1)) == 1),
                   F.struct(k.alias("level"), (right - F.lit(1)).alias("idx"))))
    per_level = F.transform(F.sequence(F.lit(0), F.lit(levels)), at)
    return F.filter(F.flatten(per_level), lambda c: c.isNotNull())


def publish_batch_conflicts(requests: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Publishes that share a target ``(tree, repo, channel)`` with another
    publish requested within ``window_seconds`` (inclusive), with the number
    of such publishes and the smallest of their ids.

    No pairs of publishes are ever formed, so a target with a burst of
    publishes costs no more than a quiet one. The time line is cut into
    aligned intervals of every power-of-two length; each publish counts into
    the one interval per length that holds its instant, and these counts and
    smallest ids are combined map-side. Each publish's window without its
    own instant, ``[t - w, t - 1]`` and ``[t + 1, t + w]``, is the disjoint
    union of at most ``4 * log2(w)`` such intervals, whose totals it looks
    up. Publishes at exactly the same instant come from one aggregate per
    target and instant.

    The counts are many more rows than Spark expects from the size of
    ``requests``, so the joins ask for a merge: none of them is broadcast.
    """
    target = ["tree", "repo", "channel"]
    routed = route_channel(requests).select(
        "publish_id", *target, F.unix_micros("requested_at").alias("t"))
    width = window_seconds * 1_000_000
    levels = max(width, 1).bit_length() + 1

    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    points = (routed.select("publish_id", *target, "t", level)
              .select("publish_id", *target, "level",
                      _shiftright(F.col("t"), F.col("level")).alias("idx"))
              .groupBy(*target, "level", "idx")
              .agg(F.count(F.lit(1)).alias("n"), F.min("publish_id").alias("min_id")))
    before = dyadic_cover(F.col("t") - F.lit(width), F.col("t") - F.lit(1), levels)
    after = dyadic_cover(F.col("t") + F.lit(1), F.col("t") + F.lit(width), levels)
    probes = routed.select("publish_id", *target,
                           F.inline(F.concat(before, after)))
    around = (probes.join(points.hint("merge"), [*target, "level", "idx"])
              .groupBy("publish_id")
              .agg(F.sum("n").alias("n_around"), F.min("min_id").alias("min_around")))

    same = (routed.groupBy(*target, "t")
            .agg(F.count(F.lit(1)).alias("n_same"), F.min("publish_id").alias("same_min")))
    # the second smallest id at an instant, for the publish holding the smallest
    same_second = (routed.join(same.where(F.col("n_same") >= 2).hint("merge"), [*target, "t"])
                   .where(F.col("publish_id") > F.col("same_min"))
                   .groupBy(*target, "t").agg(F.min("publish_id").alias("same_second")))
    other_same = F.when(F.col("publish_id") == F.col("same_min"), F.col("same_second")) \
        .otherwise(F.col("same_min"))

    n_conflicts = F.coalesce(F.col("n_around"), F.lit(0)) + F.col("n_same") - F.lit(1)
    return (routed.join(same.hint("merge"), [*target, "t"])
            .join(same_second.hint("merge"), [*target, "t"], "left")
            .join(around.hint("merge"), "publish_id", "left")
            .select("publish_id", *target, n_conflicts.alias("n_conflicts"),
                    F.least("min_around", other_same).alias("first_conflict_id"))
            .where(F.col("n_conflicts") > 0))


def publish_outcomes(index_results: DataFrame) -> DataFrame:
    """Exit code of each earlier publish from its per-partition index results.

    The first non-zero code in architecture order, then main before debug,
    then channel order; 0 when there is none. Missing results are skipped.
    Any non-zero code means the publish needs a rollback.
    """
    rows = index_results.distinct().where(F.col("code").isNotNull())
    order = F.when(F.col("code") != 0, F.struct(arch_rank("arch").alias("a"),
                                                F.col("is_debug").alias("d"),
                                                channel_rank("channel").alias("c")))
    first_failure = F.min_by("code", order)
    per_publish = (index_results.select("publish_id").distinct()
                   .join(rows.groupBy("publish_id").agg(first_failure.alias("first")),
                         "publish_id", "left"))
    exit_code = F.coalesce(F.col("first"), F.lit(0)).cast("int")
    return per_publish.select("publish_id", exit_code.alias("exit_code"),
                              (exit_code != 0).alias("needs_revert"))
