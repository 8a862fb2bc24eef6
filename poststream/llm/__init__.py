"""Operations of a training-data pipeline: extraction, deduplication, filtering, mixing, encoding.

Each module holds one operator with a general interface and, where the job has a fixed report,
the query that applies it to a folder of tables.
"""
