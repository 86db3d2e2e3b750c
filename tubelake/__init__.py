"""tubelake: Spark jobs for landed video-channel API harvests.

Landed API response pages (channels, playlists, uploads lists, video details and
comment threads) are deduplicated, checked for page-token chains and flattened
into typed channel, playlist, video and comment rows.  Refused and malformed
records are kept with a reason.  Loaded rows go into a Parquet warehouse, and a
set of reports answers questions about views, likes, comments, publishing
activity and video length.

Every operator is a function from DataFrames to DataFrames built with Spark's
DataFrame API, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
