"""Tests for main text extraction. All HTML pages in this module are synthetic."""

import html
import re
import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from stockcast.llm.bilstm import BiLstm
from stockcast.llm.html_leaves import MARK_BITS, parse_leaves
from tests.llm import samples

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()}
)
FIRST, SECOND, REMARK = (
    " ".join(samples.generate_words(seed, 45)) for seed in range(3)
)
BLOG_HTML = f"""<!DOCTYPE html><html><head><title>Anvils</title><style>p > a {{}}</style></head>
<body class="has-sidebar"><div id="cookieBanner"><p>We use cookies.</p><button>OK</button></div>
<header><h1>The Forge</h1><nav><ul><li><a href="/">Home</a><li><a href='/a>b'>Shop</a></ul></nav>
</header><div class="content-sidebar-wrap"><main><article class="post tag-social">
  <header><h1>Anvils &amp; tongs</h1><p class="byline">By <a>someone</a></p></header>
  <p>{FIRST} <a href="#">in</a>line <em>and</em> <b>spaced</b>.
  <div class="ad-slot">Buy hammers today at half the price</div>
  <h2>Care&nbsp;\n of tools</h2><ul><li>Oil<li>Wax &lt;thinly&gt;</ul>
  <script>document.write("</p><p>no")</script><p hidden>Draft<p>{SECOND}</p>
  <section id="comments"><article><b>Reader</b><p>{REMARK}</p></article></section>
</article></main><aside><p>{REMARK}</p></aside></div>
<form><label>Mail</label><select><option>Daily</select></form><footer>&copy; Forge</footer>"""
BLOG_TEXT = f"Anvils & tongs\n{FIRST} inline and spaced.\nCare of tools\nOil\nWax <thinly>\n{SECOND}"
NON_SEMANTIC_HTML = f"""<div><ul><li><a>Home</a><li><a>News</a><li><a>Shop</a><li><a>Contact</a></ul></div>
<div><h1>How to choose an anvil</h1><p>{FIRST}</p><p>Short one.</p><p>{SECOND}</p></div>
<div>&copy; Forge. All rights reserved. <a>Privacy</a> <a>Terms</a></div>"""


def extract_expected_article(page):
    """Extract the article text with regexes, which suffice for the uniform sample pages."""
    article_html = re.sub(
        "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


def reference_logits(network, inputs):
    logits = inputs @ network.direct
    for direction, steps in enumerate([range(len(inputs)), range(len(inputs))[::-1]]):
        cell = hidden = np.zeros(network.from_state.shape[1])
        for step in steps:
            preactivations = (
                inputs[step] @ network.from_input[direction]
                + hidden @ network.from_state[direction]
            )
            input_gate, forget_gate, output_gate, _ = np.split(
                1 / (1 + np.exp(-preactivations)), 4
            )
            cell = forget_gate * cell + input_gate * np.tanh(
                np.split(preactivations, 4)[3]
            )
            hidden = output_gate * np.tanh(cell)
            logits[step] += hidden @ network.to_output[direction, :, 0]
    return logits


def test_bilstm_logits_and_gradients_match_reference():
    rng = np.random.default_rng(1)
    network = BiLstm(
        *(4 * w.astype(float) for w in vars(BiLstm.untrained(3, 2, rng)).values())
    )
    inputs = rng.normal(size=(9, 3))
    bounds = np.array([0, 2, 2, 8, 9])
    targets = rng.integers(2, size=9)
    weights = rng.random(9)

    def compute_logits():
        return np.concatenate(
            [
                reference_logits(network, sequence)
                for sequence in np.split(inputs, bounds)
            ]
        )

    def compute_loss():
        return weights @ (
            np.logaddexp(0, compute_logits()) - targets * compute_logits()
        )

    assert np.allclose(network.logits(inputs, bounds), compute_logits())
    weight_grads, input_grads = network.gradients(inputs, bounds, targets, weights)
    pairs = [
        *zip(vars(network).values(), vars(weight_grads).values()),
        (inputs, input_grads),
    ]
    for tensor, gradient in pairs:
        for index in range(tensor.size):
            loss_before = compute_loss()
            tensor.flat[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-4
            )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("a < b, 1<2 &amp;amp; &#x1F600; &bogus;", ["a < b, 1<2 &amp; 😀 &bogus;"]),
        ("a<!-- <p>no</p> -->b<!-- open", ["a", "b"]),
        ("<SCRIPT>x</scripts></SCRIPT >a<script src=x />b", ["a", "b"]),
        (
            '<svg><title/><path d="1"/><text>no</text></svg>a<template><p>no</template>',
            ["a"],
        ),
        ("</div></p>a<span style='display: none'>no</span><p title=it's>b", ["a", "b"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=range(6),
)
def test_malformed_html_is_parsed_leniently(page, texts):
    assert parse_leaves([page]).texts == texts


def test_unclosed_element_is_closed_by_next_sibling():
    leaves = parse_leaves(["<p class=ad><b>x<p>y<ul><li class=ad><p>x<li>y</ul>"])
    assert (leaves.paths & MARK_BITS["advert"] > 0).tolist() == [
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "piece", ["<", "<div>x", "</i>", "<a x='", "<!--", "<script ", "<b>"]
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    parse_leaves([piece * 100_000])
    assert time.process_time() - start_time < 5
