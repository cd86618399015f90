"""Test that a hot key holding a third of all rows is never processed by a single task.

The key is a conversation, host, label or text. All turns, addresses and pages are synthetic.
"""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import pytest

from perilbook.llm.conversations import repair_conversations
from perilbook.llm.embedding_dedup import find_embedding_duplicates
from perilbook.llm.infilling import apply_fill_in_middle
from perilbook.llm.main_text import extract_main_text
from perilbook.llm.personal_data import find_personal_data
from perilbook.llm.simhash import drop_near_duplicates
from perilbook.session import build_session
from tests.small_cluster import SMALL_CLUSTER_CONF, get_max_task_shuffle_shares

WORD_EXPR = "translate(md5(string(own)), '0123456789', 'ghijklmnop')"
EMBEDDING_EXPR = (
    "transform(sequence(1, 32), place -> hash({}, place) / 1e9) AS embedding"
)


def table(spark, num_rows, *select_exprs):
    """Build a skewed DataFrame by selecting expressions over ``id``, ``own`` and ``family``.

    ``own`` is unique per row and ``family`` groups ten rows, except that every third row has the
    hot key 0 in both columns.
    """
    skewed_df = spark.range(1, num_rows + 1, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS own",
        "if(id % 3 = 0, 0, id div 15 + 1) AS family",
    )
    return skewed_df.selectExpr(*select_exprs)


def make_duplicate_documents(spark):
    return table(
        spark, 6000, "id AS doc_id", f"concat({WORD_EXPR}, ' ann@example.org') AS text"
    )


def plain_grouping(spark):
    return table(spark, 6000, "id", "family").repartition("family")


def long_conversation(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = table(
        spark,
        18_000,
        "family AS conv_id",
        "id AS turn",
        role_expr,
        "own || '.' AS text",
    )
    return repair_conversations(turns_df, part_rows=128)


def large_host(spark):
    url_expr = "concat('https://h', family, '.example/', id) AS url"
    html_expr = (
        "concat('<div>Home</div><p>This is story ', id, ' of many.</p>') AS html"
    )
    return extract_main_text(
        table(spark, 4500, "id AS page_id", url_expr, html_expr), shard_pages=32
    )


def large_label(spark):
    vectors_df = table(
        spark, 6000, "id AS vec_id", "family AS label", EMBEDDING_EXPR.format("id")
    )
    return find_embedding_duplicates(vectors_df, 0.93, region_rows=128)


def copied_text(spark):
    return drop_near_duplicates(make_duplicate_documents(spark))


def common_address(spark):
    return find_personal_data(make_duplicate_documents(spark), sample_spans=1000)


def infilling(spark):
    return apply_fill_in_middle(make_duplicate_documents(spark))


DISTRIBUTED_SKEW_JOBS = [long_conversation, large_host, large_label, copied_text]
IN_PLACE_JOBS = [common_address, infilling]


def run_jobs(log_folder: str) -> None:
    spark = build_session(
        "hot groups", SMALL_CLUSTER_CONF | {"spark.eventLog.dir": log_folder}
    )
    for job in [plain_grouping, *DISTRIBUTED_SKEW_JOBS, *IN_PLACE_JOBS]:
        spark.sparkContext.setLocalProperty("job.name", job.__name__)
        job(spark).write.format("noop").mode("overwrite").save()
    spark.stop()


@pytest.fixture(scope="module")
def largest_share(tmp_path_factory) -> dict[str, float]:
    log_folder = tmp_path_factory.mktemp("events")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_jobs, str(log_folder)).result()
    return get_max_task_shuffle_shares(next(log_folder.glob("local-*")))


def test_naive_repartition_sends_hot_key_to_one_task(largest_share):
    assert largest_share["plain_grouping"] > 0.3


@pytest.mark.parametrize("job", DISTRIBUTED_SKEW_JOBS)
def test_hot_key_is_distributed_across_tasks(largest_share, job):
    assert largest_share[job.__name__] < 0.15


@pytest.mark.parametrize("job", IN_PLACE_JOBS)
def test_shuffles_at_most_a_training_sample(largest_share, job):
    assert job.__name__ not in largest_share
