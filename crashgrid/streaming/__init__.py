"""Structured Streaming versions of landing, counting, quarantine and publishing.

Feeds arrive as Parquet files in a delivery folder (crash lines in
``src_pos`` order, camera pages in ``page_id`` order).  Each job reads the
folder with ``readStream`` and handles every micro-batch in
``foreachBatch``.  Output of a batch goes to its own folder
``batch_id=<n>``, written with overwrite: Spark replays an unfinished batch
with the same id and the same input after a restart, so the replay replaces
whatever the stopped attempt left and no row is stored twice.
"""
