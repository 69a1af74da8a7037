"""Jobs that write a report beside the rows that they return."""

from squall.plans import cleaning, features
from squall.session import output_root


def report(spark, name):
    return spark.read.option("header", True).csv(f"{output_root(spark)}/results/{name}").collect()


def test_split_sizes_and_nulled_points_are_written(spark, data_root):
    folder = f"{data_root}/sf0.001"
    split = features.stratified_split(spark, folder)
    sizes = {r["label"]: int(r["train_rows"]) + int(r["test_rows"]) for r in report(spark, "split_sizes")}
    assert len(sizes) > 1 and 2 * split.count() == sum(sizes.values())
    cleaning.clean_coordinates(spark, folder)
    assert int(report(spark, "nulled_begin_points")[0]["n_nulled"]) > 0
