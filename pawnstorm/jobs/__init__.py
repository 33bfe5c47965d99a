"""Runnable jobs over a folder of named Parquet tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``. The tables folder
holds ``archive_files.parquet`` (the archive folder as a binary file listing),
``game_messages.parquet`` (the two game topics as recorded messages) and
``landed_games.parquet`` (the games table as earlier runs left it). Jobs that
write (aggregate tables, topics, the games table, stream checkpoints, report
snapshots) write into a fresh folder under the session's
``spark.checkpoint.dir``.

- :mod:`pawnstorm.jobs.games`: aggregates, labels, report and profile of the games table
- :mod:`pawnstorm.jobs.archives`: listing, routing, parsing and publishing archives
- :mod:`pawnstorm.jobs.topics`: decoding messages, the stream job and the live report
"""
