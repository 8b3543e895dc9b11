"""Page extraction on malformed and very long pages made up for the tests, and its accuracy on unseen pages."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import html_text


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=a><body><article><p>Kept text.</p></article>",
    "<article><svg viewBox='0 0 1 1'/><p>Kept text.</p></article>",
    "<article><svg><text>drawn</text></svg><p>Kept text.</p></article>",
    "<article><p title=it's>Kept text.</p></article>",
    '<article><div class="a"">Kept text.</div></article>',
    '<article><p title="5 > 4" lang=en>Kept text.</p></i></article><a unclosed',
])
def test_malformed_markup_hides_no_text(page):
    assert [(b.text, b.path.label) for b in html_text.blocks_of(page)] == [("Kept text.", 1)]


def test_outer_marks_count_however_deep_a_block_lies():
    page = '<div class="comments">' + '<div class="a b c">' * 30 + "<p>Reply.</p>"
    assert html_text.blocks_of(page)[0].path.label == 0


@pytest.mark.parametrize("page", ["<a x " * 200_000, "<div>" * 100_000 + "x" + "</i></b></p>" * 100_000, "<!" * 300_000])
def test_malformed_pages_take_linear_time(page):
    started = time.process_time()
    html_text.blocks_of(page)
    assert time.process_time() - started < 20


def test_long_pages_are_not_padded_onto_short_ones():
    pages = [html_text.blocks_of("<p>Some words here.</p>" * n) for n in (20_000, *range(1, 64))]
    tracemalloc.start()
    labels = html_text.BlockLabeller().label(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(map(len, labels)) == list(map(len, pages)) and peak < 200e6


def test_accuracy_on_pages_that_were_not_learnt(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").where(F.col("html").isNotNull())
    labeller = html_text.train_labeller(pages.where("page_id % 2 = 0"), sample=150)
    unseen = [html_text.blocks_of(r.html) for r in pages.where("page_id % 10 = 1").select("html").collect()]
    pairs = [(b.path.label, kept) for blocks, own in zip(unseen, labeller.label(unseen)) for b, kept in zip(blocks, own) if b.path.label is not None]
    assert len(pairs) > 1000 and np.mean([label == kept for label, kept in pairs]) > 0.99
