"""Tests that the kernel SVM materializes its expanded feature vectors only in NumPy."""

from wardsignal.models import encoding, svm


def test_expanded_kernel_features_are_not_transferred_or_checkpointed(
    spark, monkeypatch
):
    df = spark.range(200).selectExpr(
        "string(id) AS anchor_id",
        "int(abs(id - 100) < 50) AS label",
        "id AS a",
        "id % 7 AS b",
    )
    training = encoding.training_set(df, ["a", "b"], scaled=True)
    vector_sizes = set()
    sum_over_rows = encoding.sum_over_rows
    checkpointed = svm.checkpointed

    def spy_sum_over_rows(vectors_df, values, aggregate_fn):
        vector_sizes.add(len(vectors_df.first().features))
        return sum_over_rows(vectors_df, values, aggregate_fn)

    def spy_checkpointed(vectors_df):
        vector_sizes.add(len(vectors_df.first().features))
        return checkpointed(vectors_df)

    monkeypatch.setattr(encoding, "sum_over_rows", spy_sum_over_rows)
    monkeypatch.setattr(svm, "checkpointed", spy_checkpointed)
    scores = svm.KernelSvm(landmarks=50).fit(training).score(training.vectors).collect()
    assert max(vector_sizes | {len(row.features) for row in scores}) == 2
    assert sum(round(row.probability) == row.label for row in scores) > 190
