"""grantlake: research-funding data jobs on Spark.

Landed bulk exports, API payloads and web pages from many funders become one
canonical table of grant awards; that table is then enriched with US-dollar
amounts, validated, deduplicated, profiled and exported.  Every job is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

from grantlake.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
