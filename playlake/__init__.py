"""playlake: a Spark-native star-schema builder for music listening data.

The library turns a raw song catalog and a raw listening log into a star
schema (one songplays fact and songs, artists, users and time dimensions),
stores each build as partitioned Parquet under a run id, and answers
"who played what, and when" reports over it.

Everything is expressed with the DataFrame / SQL API so that Catalyst can
prune columns, push filters into the Parquet scans and pick join strategies;
no Python runs per row.
"""

__all__ = ["schemas"]
