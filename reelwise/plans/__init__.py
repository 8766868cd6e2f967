"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns one DataFrame.

A query that runs a full job publishes the job's outputs to a scratch directory and reads its result back from there.
Each ``*_sql`` module holds the DuckDB SQL reference queries that the tests compare its sibling module against.
"""
