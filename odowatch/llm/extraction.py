"""Extract the main text of web pages using per-host voting on DOM paths.

Pages on the same host share a few templates. Each page votes for the normalized path of its
top-scoring container, and its text is then extracted using the paths selected for its host. This
corrects pages where scoring alone fails, such as a short article beside a long unmarked sidebar.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.llm.columns import attach, unique_column_name, with_struct_fields
from odowatch.llm.containers import Layout
from odowatch.llm.tasks import make_text_udf
from odowatch.llm.urls import url_host
from odowatch.workspace import materialize, scratch_tables


@dataclass(frozen=True)
class PathVotingConfig:
    """Path voting thresholds. A content path needs ``min_votes`` votes. A template path has the
    same text on at least ``template_pages`` otherwise different pages, and different text on none.

    Pages with none of the selected content paths fall back to their own container scores.
    """

    min_votes: int = 2
    template_pages: int = 5


def extract_main_text(
    pages_df: DataFrame, config: PathVotingConfig = PathVotingConfig()
) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, minus boilerplate.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. Null pages and pages without an article get an empty string. A
    page whose ``url`` has no host is scored alone. Duplicate rows each vote and get the same text.
    """

    def extract(htmls: list[str], page_paths: list[dict | None]) -> dict[str, list]:
        return {
            "text": [
                _extract_page_text(html, **(paths or {}))
                for html, paths in zip(htmls, page_paths)
            ]
        }

    with scratch_tables(pages_df.sparkSession) as store:
        votes_df = store(_collect_path_votes(pages_df))
        page_paths_df = materialize(
            _group_paths_by_page(votes_df, store(_select_host_paths(votes_df, config)))
        )
    paths_col = unique_column_name(pages_df, "paths")
    joined_df = attach(pages_df, _page_key(), page_paths_df, paths_col)
    text_struct = make_text_udf(pages_df.sparkSession, extract, "text string")(
        "html", paths_col
    )
    return with_struct_fields(joined_df, text_struct).drop(paths_col)


def _page_key() -> Column:
    """Build the page join key. A hash collision only adds more paths selected for the same host."""
    return F.struct(
        url_host(F.col("url")).alias("host"), F.xxhash64("html").alias("html_hash")
    )


def _collect_path_votes(pages_df: DataFrame) -> DataFrame:
    """Return one row per ``page`` and ``path``, skipping pages without a host."""
    schema = "ballot array<struct<path long, vote long, digest long, page_digest long>>"
    votes = make_text_udf(pages_df.sparkSession, _compute_batch_votes, schema)("html")[
        "ballot"
    ]
    return (
        pages_df.select(_page_key().alias("page"), "html")
        .filter(F.col("page.host") != "")
        .select("page", F.inline(votes))
    )


def _select_host_paths(votes_df: DataFrame, config: PathVotingConfig) -> DataFrame:
    """Select each host's content and template paths, with their vote statistics in ``standing``.

    Votes are partially aggregated within each task, so a large host shuffles few rows.
    """
    same_text = F.min("digest") == F.max("digest")
    pages_differ = F.min("page_digest") != F.max("page_digest")
    enough_pages = F.count("*") >= config.template_pages
    return (
        votes_df.filter(F.isnotnull("digest"))
        .groupBy(F.col("page.host").alias("host"), "path")
        .agg(
            F.sum("vote").alias("votes"),
            F.count("*").alias("pages"),
            (same_text & pages_differ & enough_pages).alias("is_template"),
        )
        .filter(F.col("is_template") | (F.col("votes") >= config.min_votes))
        .select(
            F.struct("host", "path").alias("key"),
            F.struct("votes", "pages", "is_template").alias("standing"),
        )
    )


def _group_paths_by_page(votes_df: DataFrame, host_paths_df: DataFrame) -> DataFrame:
    """Collect each page's ``winners`` (ranked by votes, then page count) and ``template`` paths.

    The arrays contain only paths present on the page, so they do not grow with the host's size.
    """
    is_template = F.col("standing.is_template")
    sort_key = F.struct(-F.col("standing.votes"), -F.col("standing.pages"), "path")
    winners = F.array_sort(F.collect_set(F.when(~is_template, sort_key)))["path"]
    template = F.collect_set(F.when(is_template, F.col("path")))
    return (
        attach(votes_df, F.struct("page.host", "path"), host_paths_df, "standing")
        .filter(F.isnotnull("standing"))
        .groupBy("page")
        .agg(
            F.struct(winners.alias("winners"), template.alias("template")).alias(
                "paths"
            )
        )
    )


def _compute_batch_votes(htmls: list[str]) -> dict[str, list]:
    """Return a vote record for each path of each page, with a digest if the path has text.

    The root path is excluded, since every page has it.
    """
    votes = []
    for layout in map(Layout, htmls):
        best = layout.paths[layout.main_containers()[0]]
        digests = layout.digests()
        page_digest = digests.get(layout.paths[0])
        paths = set(layout.paths.values()) - {layout.paths[0]}
        votes.append(
            [
                (path, int(path == best), digests.get(path), page_digest)
                for path in paths
            ]
        )
    return {"ballot": votes}


def _extract_page_text(
    html: str, winners: Sequence[int] = (), template: Sequence[int] = ()
) -> str:
    layout = Layout(html, set(template))
    return layout.text(layout.main_containers(winners))
