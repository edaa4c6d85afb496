import numpy as np

from haulcast.llm.key_filter import build_bloom_filter, might_contain
from haulcast.session import create_local_df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    present_keys, absent_keys = np.random.default_rng(1).integers(
        -(2**63), 2**63, (2, 20_000)
    )
    present_keys[:5] = -(2**63), -1, 0, 0, 2**63 - 1
    df = create_local_df(spark, zip(present_keys.tolist()), "key long")
    default = build_bloom_filter(df)
    capped = build_bloom_filter(df, max_words=700)
    empty = build_bloom_filter(df.limit(0))
    assert (
        might_contain(default, present_keys).all()
        and might_contain(default, absent_keys).mean() < 0.01
    )
    assert might_contain(capped, present_keys).all() and len(capped) == 700
    assert not might_contain(empty, present_keys).any()
