"""Command-line entries end to end on small files written by the tests."""

import glob
import os

from pyspark.sql import functions as F

from quarry import cli
from quarry.plans import baskets as BP
from quarry.plans import matrices as MP
from quarry.plans import trips as TP
from quarry.sources import text as io


def write_lines(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def read_text(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        out += [x.rstrip("\n") for x in open(f) if x.strip()]
    return out


def test_matmul_cli(spark, tmp_out):
    write_lines(f"{tmp_out}/a.txt", ["0,0,1", "0,1,2", "1,0,3", "2,5,9", "0,0", "0,0,1.5"])
    write_lines(f"{tmp_out}/b.txt", ["0,0,4", "0,1,2", "1,0,5", "1,1,-1"])
    cli.matmul(spark, cli.parser().parse_args(["matmul", f"{tmp_out}/a.txt", f"{tmp_out}/b.txt", f"{tmp_out}/out"]))
    assert sorted(read_text(f"{tmp_out}/out/product")) == ["0,0\t14", "0,1\t0", "1,0\t12", "1,1\t6"]
    bad = spark.read.parquet(f"{tmp_out}/out/quarantine").select("line", "reason").collect()
    assert sorted(tuple(r) for r in bad) == [("0,0", "too_few_fields"), ("0,0,1.5", "not_integer")]


def test_itemsets_cli(spark, tmp_out):
    write_lines(f"{tmp_out}/b.txt", ["1,2,3", "1,2", "1,3", "2,3", "1,2,3,4", "5", "x12,3"])
    cli.itemsets(spark, cli.parser().parse_args(["itemsets", f"{tmp_out}/b.txt", "0.3", f"{tmp_out}/out"]))
    got = sorted(read_text(f"{tmp_out}/out/itemsets"))
    assert got == sorted(["1", "2", "3", "1,2", "1,3", "2,3", "1,2,3"])
    assert spark.read.parquet(f"{tmp_out}/out/quarantine").count() == 1


def test_itemset_writer_round_trip(spark, sf001, tmp_out):
    found = BP.son_frequent_itemsets(spark, sf001)
    io.write_itemsets(found, f"{tmp_out}/sets")
    back = io.read_itemsets(spark, f"{tmp_out}/sets")
    assert sorted(r["items"] for r in back.collect()) == sorted(r["items"] for r in found.collect())


def test_matrix_writer_round_trip(spark, sf001, tmp_out):
    product = MP.sparse_matmul(spark, sf001)
    io.write_matrix(product, f"{tmp_out}/m")
    back = io.read_matrix_output(spark, f"{tmp_out}/m")
    assert sorted(back.collect()) == sorted(product.collect())


def test_trips_cli(spark, odd, tmp_out):
    src = os.path.join(odd, "trips.parquet")
    cli.trips_load(spark, cli.parser().parse_args(["trips-load", src, f"{tmp_out}/typed"]))
    typed = spark.read.parquet(f"{tmp_out}/typed")
    assert typed.count() == TP.trips_typed_load(spark, odd).count()
    assert "pickup_date" in typed.columns
    cli.trips_clean(spark, cli.parser().parse_args(["trips-clean", src, f"{tmp_out}/clean"]))
    clean = spark.read.parquet(f"{tmp_out}/clean/clean")
    removed = spark.read.parquet(f"{tmp_out}/clean/removed")
    assert clean.count() == TP.trips_clean(spark, odd).count()
    assert clean.count() + removed.count() == typed.count()
    assert removed.filter(F.size("reasons") == 0).count() == 0


def test_nb_cli(spark, tmp_out):
    # Made-up review, label and test files for the test.
    def pad(s):
        return s.ljust(20, "0")
    write_lines(f"{tmp_out}/train.txt", [
        f"{pad('d1')} Great great room, the hotel", f"{pad('d2')} Dirty room",
        f"{pad('d3')} Amazing luxury, great!", f"{pad('d4')} dirty awful awful"])
    write_lines(f"{tmp_out}/labels.txt", [
        f"{pad('d1')} truthful positive", f"{pad('d2')} truthful negative",
        f"{pad('d3')} deceptive positive", f"{pad('d4')} deceptive negative", "short line"])
    write_lines(f"{tmp_out}/test.txt", [
        f"{pad('t1')} great room", f"{pad('t2')} awful", f"{pad('t3')} AWFUL", f"{pad('t4')} unseen the"])
    cli.nb_train(spark, cli.parser().parse_args(
        ["nb-train", f"{tmp_out}/train.txt", f"{tmp_out}/labels.txt", f"{tmp_out}/nb"]))
    assert spark.read.parquet(f"{tmp_out}/nb/bad_label_lines").count() == 1
    cli.nb_classify(spark, cli.parser().parse_args(
        ["nb-classify", f"{tmp_out}/test.txt", f"{tmp_out}/nb/model", f"{tmp_out}/pred"]))
    got = sorted(read_text(f"{tmp_out}/pred"))
    assert got == [f"{pad('t1')} truthful positive", f"{pad('t2')} deceptive negative",
                   f"{pad('t3')} truthful positive", f"{pad('t4')} truthful positive"]


def test_trips_report_cli_on_a_file_without_ids(spark, odd, tmp_out):
    raw = spark.read.parquet(os.path.join(odd, "trips.parquet"))
    (raw.drop("trip_id", "ingest_ts").withColumnRenamed("pickup_ts", "Pickup time").coalesce(1)
     .write.option("header", True).csv(f"{tmp_out}/csv"))
    cli.trips_report(spark, cli.parser().parse_args(["trips-report", f"{tmp_out}/csv", f"{tmp_out}/out", "--column", "Pickup time=pickup_ts"]))
    read = lambda name: spark.read.parquet(f"{tmp_out}/out/{name}")
    figures = {(r["section"], r["item"]): r["value"] for r in read("figures").collect()}
    assert figures["lines", "read"] == raw.count() > TP.trips_typed_load(spark, odd).count()
    assert figures["lines", "clean"] == read("clean").count() == read("distance_histogram").agg(F.sum("n")).first()[0]
    fit = {r["split"]: r["r2"] for r in read("tip_model").collect()}
    assert fit["train"] > 0.5 and fit["test"] > 0.5
