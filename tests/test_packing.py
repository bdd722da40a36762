from formline.operators.packing import sent_packed


def test_every_value_arrives_unchanged(spark):
    rows = [
        ("a", 0, 63), ("b", 1, 0), (None, 62, 2), ("c", None, None), ("d", 1, None),
        ("e", -1, 2**63 - 1), ("f", 64, -(2**63)), ("g", -(2**31), 1), ("h", 2**31 - 1, 1),
    ]
    df = spark.createDataFrame(rows, "team string, goals int, points bigint")
    sent = []
    got = sent_packed(df, ["goals", "points"], lambda r: sent.append(r) or r.repartition(3, "team"))
    assert got.dtypes == df.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, df.collect()))
    assert sent[0].where("_whole is null").count() == 3


def test_many_columns_take_several_numbers(spark):
    names = [f"c{i}" for i in range(25)]
    df = spark.range(70).selectExpr("string(id) as team", *(f"int((id + {i}) % 70) as {c}" for i, c in enumerate(names)))
    assert sorted(sent_packed(df, names, lambda r: r.repartition(3, "team")).collect()) == sorted(df.collect())
