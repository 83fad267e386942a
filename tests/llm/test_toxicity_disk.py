"""Tests for executor disk usage during toxicity training. The insult and all texts are synthetic."""

from __future__ import annotations

from tastegrid.llm.toxicity import Ftrl, fit_toxicity
from tastegrid.sources.views import local_table
from tests.llm.corpus import make_documents, generate_text
from tests.support import shuffle_ids_on_disk


def test_epoch_cleans_up_own_shuffle_and_retains_shard_shuffle(spark):
    docs = make_documents(
        spark,
        [
            generate_text(80, doc_id) + " zorgblat" * (doc_id % 2)
            for doc_id in range(100)
        ],
    )
    labels = local_table(spark, enumerate([0, 1] * 50), "doc_id BIGINT, toxic INT")
    latest_shuffle_ids = []

    class ShuffleTrackingFtrl(Ftrl):
        def __reduce__(self):
            return Ftrl, ()

        def train(self, shards):
            latest_shuffle_ids.append(max(shuffle_ids_on_disk(spark)))
            return super().train(shards)

        def _epoch(self, *args):
            state = super()._epoch(*args)
            latest_shuffle_ids.append(max(shuffle_ids_on_disk(spark)))
            return state

    assert (
        len(
            fit_toxicity(
                docs, labels, learner=ShuffleTrackingFtrl(epochs=2), shard_bytes=30_000
            ).weights
        )
        > 0
    )
    assert latest_shuffle_ids == [latest_shuffle_ids[0]] * 3
