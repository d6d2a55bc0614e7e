"""Publication of warehouse tables: Parquet folders, the Spark catalog and JDBC."""

__all__ = []
