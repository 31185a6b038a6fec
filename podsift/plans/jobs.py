"""Jobs that change the catalogue: ingest, download, transcribe, catch up.

The stored tables are never rewritten.  A job appends to a workspace: new
episodes, download outcomes, transcript updates, quarantined polls, the echo
of feed events and the audio store.  The current episode view is the index
plus the additions, with the latest log rows applied (see
``operators.catalog.current_episodes``).  Every side-effecting result is
written once and read back, so a lazy plan never runs a download or a
recognition twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.operators import assemble, audio, catalog, feeds, fetch, recognize
from podsift.operators.catalogue_state import CatalogueState
from podsift.operators.recognize import RecognizerFactory
from podsift.session import scratch_dir, ship_package, use_utc
from podsift.sources import sinks, store
from podsift.sources.versions import VersionedFolder
from podsift.tables import EPISODE_COLUMNS, SCHEMAS, read_table

FILE_TRANSCRIPTS = "path string, transcriptions string"
INGESTED_POLLS = "poll_id bigint, feed string, fetched_at timestamp, reason string"
TRANSCRIPT_LOG = SCHEMAS["transcripts"]
DOWNLOAD_LOG = SCHEMAS["downloads"]
# Rows of costly audio work per task when work is spread over tasks.
PIECES_PER_TASK = 4


class Workspace:
    """The folders one deployment appends to, under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.downloads = f"{self.root}/downloads"
        self.transcripts = f"{self.root}/transcripts"
        self.ingested = VersionedFolder(spark, f"{self.root}/ingested")
        self.echo = f"{self.root}/feed_events"
        self.file_transcripts = f"{self.root}/file_transcripts"
        self.store = f"{self.root}/store"
        for path, schema in [
            (self.downloads, DOWNLOAD_LOG),
            (self.transcripts, TRANSCRIPT_LOG),
            (self.file_transcripts, FILE_TRANSCRIPTS),
        ]:
            spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def episodes_added(self) -> DataFrame:
        """The episodes that all ingest runs added to the index."""
        return self.ingested.read_all("episodes", SCHEMAS["episodes"])

    def polls(self) -> DataFrame:
        """Every ingested poll, with the reason if it was rejected."""
        return self.ingested.read_all("polls", INGESTED_POLLS)


def _next_run_id(*logs: DataFrame) -> int:
    best = 0
    for log in logs:
        value = log.agg(F.max("run_id")).first()[0]
        best = max(best, value or 0)
    return best + 1


# --- ingest --------------------------------------------------------------------------------

def ingest_feeds_into(polls: DataFrame, index: DataFrame, ws: Workspace) -> DataFrame:
    """Add unseen episodes from landed polls; returns the rows this run added.

    A run parses each poll that no earlier run took in once.  The polls with their
    reject reasons, the new episodes and the JSON echo of all items are published
    together, so a run that fails leaves nothing behind and is repeated whole, and a
    rerun on the same polls adds nothing.
    """
    runs = ws.ingested
    folder = runs.new_folder()
    unseen = polls.join(ws.polls().select("poll_id"), "poll_id", "left_anti")
    parsed = feeds.parsed_polls(unseen)
    runs.write(folder, "polls", parsed)
    items = feeds.items_of(runs.read_from(folder, "polls", parsed.schema))
    known = index.select("id").unionByName(ws.episodes_added().select("id"))
    runs.write(folder, "episodes", catalog.insert_new_episodes(items, known))
    sinks.echo_events(items, f"{runs.root}/{folder}/echo")
    runs.publish(folder)
    return runs.read_from(folder, "episodes", SCHEMAS["episodes"])


def current_episode_view(index: DataFrame, downloads: DataFrame, transcripts: DataFrame) -> DataFrame:
    return catalog.current_episodes(index, downloads, transcripts)


def write_current_episodes(index: DataFrame, downloads: DataFrame, transcripts: DataFrame, path: str) -> DataFrame:
    """Write the merged episode table as a snapshot and return it read back."""
    merged = catalog.current_episodes(index, downloads, transcripts)
    sinks.overwrite_table(merged, path)
    return merged.sparkSession.read.schema(SCHEMAS["episodes"]).parquet(path)


# --- download ------------------------------------------------------------------------------

def download_missing(
    spark: SparkSession,
    index: DataFrame,
    objects: DataFrame,
    ws: Workspace,
    downloads_log: DataFrame,
    fetcher=None,
    partitions: int | None = None,
) -> DataFrame:
    """Download every pending episode into the store; log each outcome once.

    The pending set is snapshotted first, so its size is known and the work
    is dealt over tasks; the outcomes are appended to the download log as
    partial updates of the downloaded flag and returned as written.
    """
    ship_package(spark)
    run_id = _next_run_id(downloads_log)
    snapshot = scratch_dir(spark, "pending-downloads")
    catalog.pending_downloads(index, objects).write.parquet(snapshot)
    pending = spark.read.parquet(snapshot)
    n = pending.count()
    if n == 0:
        return spark.createDataFrame([], DOWNLOAD_LOG)
    parts = partitions or max(1, min(n, spark.sparkContext.defaultParallelism * 4))
    outcomes = fetch.with_run_id(fetch.download_audio(pending, ws.store, fetcher, parts), run_id)
    out = scratch_dir(spark, "download-outcomes")
    outcomes.select("id", "downloaded", "error", "run_id").write.parquet(out)
    written = spark.read.schema(DOWNLOAD_LOG).parquet(out)
    sinks.append_table(written, ws.downloads)
    return written


def fill_store(
    spark: SparkSession,
    index: DataFrame,
    objects: DataFrame,
    ws: Workspace,
    downloads_log: DataFrame,
    fetcher=None,
) -> DataFrame:
    """Download what is missing and check it: (id, downloaded, length, sha256), as read back from the store.

    Objects that the workspace's store already holds aren't downloaded again.
    """
    present = objects.unionByName(store_listing_of(spark, ws))
    outcomes = download_missing(spark, index, present, ws, downloads_log, fetcher).select("id", "downloaded")
    stored = fetch.read_back(outcomes.where("downloaded").select("id").distinct(), ws.store)
    return outcomes.join(stored, "id", "left").select("id", "downloaded", "length", "sha256")


def mark_present_downloads(index: DataFrame, objects: DataFrame, ws: Workspace, run_id: int) -> DataFrame:
    """Log ``downloaded = true`` for stored audio whose flag says otherwise."""
    stale = catalog.reconcile_download_flags(index, objects).where(F.col("action") == "mark_downloaded")
    rows = stale.select(
        "id", F.lit(True).alias("downloaded"), F.lit(None).cast("string").alias("error"),
        F.lit(run_id).cast("long").alias("run_id"),
    )
    sinks.append_table(rows, ws.downloads)
    return rows


# --- transcription -------------------------------------------------------------------------

def recognize_fixed_chunks(files: DataFrame, factory: RecognizerFactory, sec: int = 30) -> DataFrame:
    """(path, chunk_no, text, ok) for every fixed-length chunk of every decodable file."""
    ship_package(files.sparkSession)
    chunks = audio.fixed_chunks(audio.normalize_audio(files), sec)
    return recognize.recognize_chunks(chunks, factory)


def transcribe_files_into(
    files: DataFrame, factory: RecognizerFactory, ws: Workspace, sec: int = 30
) -> DataFrame:
    """Normalise, cut into chunks, recognise, join in order, append (path, text)."""
    spark = files.sparkSession
    ship_package(spark)
    decoded_path = scratch_dir(spark, "decoded-files")
    audio.normalize_audio(files).write.parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    chunks = audio.fixed_chunks(decoded, sec)
    n = chunks.count()
    texts = recognize.recognize_chunks(
        recognize.spread_work(chunks, -(-n // PIECES_PER_TASK)), factory
    )
    result = assemble.assemble_transcripts(texts)
    out = scratch_dir(spark, "file-transcripts")
    result.write.parquet(out)
    written = spark.read.schema(FILE_TRANSCRIPTS).parquet(out)
    sinks.append_table(written, ws.file_transcripts)
    return written


def transcribe_backlog_into(
    spark: SparkSession,
    index: DataFrame,
    audio_files: DataFrame,
    factory: RecognizerFactory,
    ws: Workspace,
    transcripts_log: DataFrame,
) -> DataFrame:
    """Transcribe every pending episode; append one transcript update per episode.

    Missing or undecodable audio gives a failed update (status 1) and the
    episode stays pending.  Audio is decoded once and materialised; segments
    of all episodes are dealt over tasks, so a long episode is recognised in
    parallel.
    """
    ship_package(spark)
    run_id = _next_run_id(transcripts_log)
    loaded = store.load_audio_by_key(index, audio_files)
    decoded_path = scratch_dir(spark, "decoded-backlog")
    failed_load = loaded.where(F.col("error").isNotNull()).select("id", "error")
    found = loaded.where(F.col("error").isNull()).select("id", "content")
    audio.measure_audio(found, key="id", keep_pcm=True).unionByName(
        failed_load, allowMissingColumns=True
    ).write.parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    pieces_path = scratch_dir(spark, "segments")
    audio.segment_audio(decoded, key="id").write.parquet(pieces_path)
    pieces = spark.read.parquet(pieces_path)
    n = pieces.count()
    texts = recognize.recognize_chunks(
        recognize.spread_work(pieces, -(-n // PIECES_PER_TASK)), factory, key="id"
    )
    ok_ids = decoded.where(F.col("error").isNull()).select("id")
    text = assemble.assemble_segments(texts, ok_ids, key="id")
    updates = text.select(
        "id", "transcription", F.lit(0).alias("status"), F.lit(None).cast("string").alias("error")
    ).unionByName(
        decoded.where(F.col("error").isNotNull()).select(
            "id", F.lit(None).cast("string").alias("transcription"), F.lit(1).alias("status"), "error"
        )
    )
    # Updates of ids that the index does not know are logged as failures.
    known = index.select("id").withColumn("_known", F.lit(True))
    updates = updates.join(known, "id", "left").select(
        "id",
        "transcription",
        F.when(F.col("_known"), F.col("status")).otherwise(F.lit(1)).cast("int").alias("status"),
        F.when(F.col("_known"), F.col("error")).otherwise(F.lit("unknown episode")).alias("error"),
        F.lit(run_id).cast("long").alias("run_id"),
    )
    out = scratch_dir(spark, "transcript-updates")
    updates.write.parquet(out)
    written = spark.read.schema(TRANSCRIPT_LOG).parquet(out)
    sinks.append_table(written, ws.transcripts)
    return written


def catch_up_run(
    spark: SparkSession,
    tables_dir: str,
    ws: Workspace,
    factory: RecognizerFactory,
    fetcher=None,
) -> DataFrame:
    """One scheduled run: fix stale flags, download what is missing, transcribe.

    Every step reads the current view (index, additions and logs), so running
    it again only retries what is still missing or pending.  Returns the log
    rows this run wrote, as (log, id, ok, error, run_id).
    """
    use_utc(spark)
    base_downloads = read_table(spark, tables_dir, "downloads")
    base_transcripts = read_table(spark, tables_dir, "transcripts")
    downloads_log = base_downloads.unionByName(ws.read(ws.downloads, DOWNLOAD_LOG))
    transcripts_log = base_transcripts.unionByName(ws.read(ws.transcripts, TRANSCRIPT_LOG))
    index = read_table(spark, tables_dir, "episodes").unionByName(ws.episodes_added())
    objects = read_table(spark, tables_dir, "stored_objects").unionByName(store_listing_of(spark, ws))
    run_id = _next_run_id(downloads_log)
    known = catalog.current_episodes(index, downloads_log, transcripts_log)
    flags = mark_present_downloads(known, objects, ws, run_id)
    flags = spark.read.schema(DOWNLOAD_LOG).parquet(ws.downloads).where(F.col("run_id") == run_id)
    current = catalog.current_episodes(index, downloads_log.unionByName(flags), transcripts_log)
    downloaded = download_missing(spark, current, objects, ws, downloads_log.unionByName(flags), fetcher)
    current = catalog.current_episodes(
        index, downloads_log.unionByName(flags).unionByName(downloaded), transcripts_log
    )
    audio_files = read_table(spark, tables_dir, "audio_files").unionByName(stored_audio_of(spark, ws))
    transcribed = transcribe_backlog_into(spark, current, audio_files, factory, ws, transcripts_log)
    return (
        flags.select(F.lit("downloads").alias("log"), "id", F.col("downloaded").alias("ok"), "error", "run_id")
        .unionByName(downloaded.select(F.lit("downloads").alias("log"), "id", F.col("downloaded").alias("ok"), "error", "run_id"))
        .unionByName(transcribed.select(F.lit("transcripts").alias("log"), "id", (F.col("status") == 0).alias("ok"), "error", "run_id"))
    )


def stored_audio_of(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The workspace store's files with content, under the store root's names."""
    import os

    local = ws.store[len("file:"):] if ws.store.startswith("file:") else ws.store
    if "://" not in local and not os.path.isdir(local):
        return spark.createDataFrame([], SCHEMAS["audio_files"])
    files = spark.read.format("binaryFile").load(ws.store.rstrip("/") + "/*")
    return files.select(
        F.concat(F.lit(catalog.STORE_ROOT), F.substring_index("path", "/", -1)).alias("path"),
        "modificationTime",
        "length",
        "content",
    )


def store_listing_of(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The workspace store as (path, modificationTime, length) under the store root."""
    import os

    local = ws.store[len("file:"):] if ws.store.startswith("file:") else ws.store
    if "://" not in local and not os.path.isdir(local):
        return spark.createDataFrame([], SCHEMAS["stored_objects"])
    listing = spark.read.format("binaryFile").load(ws.store.rstrip("/") + "/*")
    return listing.select(
        F.concat(F.lit(catalog.STORE_ROOT), F.substring_index("path", "/", -1)).alias("path"),
        "modificationTime",
        "length",
    )


# --- jobs over a catalogue folder ------------------------------------------------------------

def _workspace(spark: SparkSession, name: str) -> Workspace:
    use_utc(spark)
    return Workspace(spark, scratch_dir(spark, name))


def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed poll; returns the new episode rows appended."""
    ws = _workspace(spark, "ingest-feeds")
    return ingest_feeds_into(
        read_table(spark, tables_dir, "feed_bodies"), read_table(spark, tables_dir, "episodes"), ws
    )


def feed_item_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every accepted poll, also echoed as JSON lines.

    Bodies are parsed for the table only; the echo is written from the table.
    """
    ws = _workspace(spark, "feed-item-events")
    path = f"{ws.root}/feed_item_events"
    feeds.feed_item_events(read_table(spark, tables_dir, "feed_bodies")).write.parquet(path)
    events = spark.read.parquet(path)
    sinks.echo_events(events, ws.echo)
    return events


def current_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The episode index with the latest download and transcript updates applied.

    The merged table is written as a snapshot in the shared folder and read back.
    """
    ws = _workspace(spark, "current-episodes")
    return write_current_episodes(
        read_table(spark, tables_dir, "episodes"),
        read_table(spark, tables_dir, "downloads"),
        read_table(spark, tables_dir, "transcripts"),
        f"{ws.root}/episodes_current",
    )


def catalogue_versions(spark: SparkSession, tables_dir: str, runs: int = 1000) -> DataFrame:
    """Fold both logs into the catalogue, ``runs`` runs a version, and show what each version changed."""
    use_utc(spark)
    state = CatalogueState(spark, scratch_dir(spark, "catalogue-versions"))
    state.start(read_table(spark, tables_dir, "episodes"))
    version = F.expr(f"run_id div {runs}").alias("version")
    logs = [read_table(spark, tables_dir, name) for name in ("downloads", "transcripts")]
    numbers = logs[0].select(version).union(logs[1].select(version)).distinct()
    rows = []
    # One row for each thousand runs that were logged.
    for (number,) in sorted(numbers.collect()):
        folded = state.fold(*(log.where(version == number) for log in logs))
        rows.append((number, *state.summary(folded).first()))
    return spark.createDataFrame(rows, "version bigint, downloaded bigint, transcribed bigint, changed bigint")


def download_missing_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download the audio of every pending episode over HTTP; returns the outcomes logged."""
    ws = _workspace(spark, "download")
    return download_missing(
        spark,
        read_table(spark, tables_dir, "episodes"),
        read_table(spark, tables_dir, "stored_objects"),
        ws,
        read_table(spark, tables_dir, "downloads"),
    )
