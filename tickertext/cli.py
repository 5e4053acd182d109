"""Run a job from input tables to an output folder in one command.

    python -m tickertext.cli hashtag-ranking --input /data/tables --output /data/out/hashtags

``--input`` holds the raw tables (``tweets.parquet``, ``forum_posts.parquet``, ...). The job writes
its own output files and a Parquet copy of its result table under ``<output>/result``.
"""

from __future__ import annotations

import argparse
import sys

from tickertext.plans import jobs, signals, stored_csv
from tickertext.plans.export import run_forum_crawl_export
from tickertext.session import build_session

JOBS = {
    "hashtag-ranking": jobs.run_hashtag_ranking,
    "tweet-word-ranking": jobs.run_tweet_word_ranking,
    "hashtag-sentiment": jobs.run_hashtag_sentiment,
    "price-trend-dates": jobs.run_price_trend_dates,
    "forum-trend-words": jobs.run_forum_trend_words,
    "forum-token-count": jobs.run_forum_token_count,
    "tweet-daily-volume": jobs.run_tweet_daily_volume,
    "index-panel": jobs.run_index_panel,
    "coin-metal-comparison": jobs.run_coin_metal_comparison,
    "forum-post-stats": jobs.run_forum_post_stats,
    "price-snapshot-export": jobs.run_price_snapshot_export,
    "chart-series": jobs.run_chart_series,
    "csv-collection-load": stored_csv.run_csv_collection_load,
    "post-csv-stats": stored_csv.run_post_csv_stats,
    "trend-word-forecast": signals.run_trend_word_forecast,
    "forum-crawl-export": run_forum_crawl_export,
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tickertext", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the raw tables")
    parser.add_argument("--output", required=True, help="folder to write the job's outputs to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = JOBS[args.job](spark, args.input, args.output)
    print(f"{args.job}: {result.count()} result rows written under {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
