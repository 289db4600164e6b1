"""Synthetic training pages that render a corpus's words in many different layouts.

A crawl of few sites covers few layouts. These pages add the missing kinds of boilerplate in random
order, and label every region in the markup so that each block's class is known.
"""

import random
import re
from collections.abc import Sequence
from html import escape

# The possible expansions of each part of a page. ``{part}`` expands once and ``{part*n}`` up to n
# times; ``{few}``, ``{some}`` and ``{many}`` expand to runs of words.
_TEMPLATES = {
    "page": [
        "{top*3}{region}{bottom*4}",
        "{top*2}<div>{sidebar*1}{region}{bottom*2}</div>{footer}",
        "<div>{header}{top*1}<main>{top*1}{story}{bottom*2}</main>{footer}{notice*1}</div>",
        "{top*1}{region}{bottom*1}",
        "{fragment}",
    ],
    "fragment": [
        "{region}",
        "<main>{prose}</main>",
        "<main>{paragraph}{paragraph*2}</main>",
    ],
    "top": [
        "{header}",
        "{menu}",
        "{menu}",
        "{notice}",
        "{advert}",
        "{form}",
        "{sidebar}",
    ],
    "bottom": [
        "{comments}",
        "{comments}",
        "{sidebar}",
        "{footer}",
        "{advert}",
        "{top}",
    ],
    "region": ["{story}", "{story}", "<main>{title*1}{body}</main>"],
    "story": [
        "<article>{title}{body}{closing*2}</article>",
        "<article>{title*1}{body}</article>",
        "<div class=post>{title}{body}{closing*1}</div>",
    ],
    "title": [
        "<h1>{some}</h1>",
        "<h1>{few}</h1>",
        "<h2>{some}</h2>",
        "<header><h1>{some}</h1>{trimming*1}</header>",
    ],
    "body": [
        "{passage}",
        "{paragraph}{passage*5}",
        "{passage*12}{paragraph}",
        "{paragraph*40}",
    ],
    "passage": [
        *["{paragraph}{paragraph*2}"] * 6,
        "<h2>{some}</h2>{paragraph}",
        "<div>{prose}</div>",
        "{prose}<br>",
        "<blockquote>{prose}</blockquote>",
        "<ul>{point*5}</ul>",
        "<table>{row*3}</table>",
        "{insert}{paragraph}",
        "{insert}{paragraph}",
    ],
    "paragraph": ["<p>{prose}</p>"] * 6
    + ["<p>{few}</p>", "<p>{inline}</p>", "<p><b>{many}</b>"],
    "prose": [
        "{many}",
        "{many}",
        "{some}",
        "{many} {inline} {some}",
        "{inline} {many} {inline}.",
    ],
    "inline": ["{link}", "<b>{few}</b>", "<span>{few}</span>"],
    "point": ["<li>{few}</li>", "<li>{prose}</li>"],
    "row": ["<tr><td>{few}</td><td>{some}</td></tr>"],
    "insert": ["{advert}", "{sidebar}", "{notice}", "{form}", "{trimming}", "{menu}"],
    "closing": ["{trimming}", "{comments}", "{footer}", "{insert}"],
    "link": ["<a>{few}</a>"] * 4 + ["<a>{some}</a>"],
    "linked_item": ["<li>{link}</li>"],
    "next_link": [" {link}", " | {link}"],
    "links": [
        "<ul>{linked_item}{linked_item*7}</ul>",
        "<div>{link}{next_link*5}</div>",
    ],
    "blurb": ["{some}", "<p>{some}</p>", "<p>{prose}</p>", "{some} {link}", "{links}"],
    "menu": [
        "<nav>{links}</nav>",
        "<nav><a>Home</a> <a>About</a> <a>Contact</a>{links*1}</nav>",
    ],
    "header": [
        "<header>{blurb}{menu*1}</header>",
        "<header><h1>{few}</h1>{blurb*1}</header>",
    ],
    "footer": [
        "<footer>{blurb}{blurb*2}</footer>",
        "<div id=footer>&copy; {few} All rights reserved. <a>Privacy</a> <a>Terms</a></div>",
    ],
    "sidebar": [
        "<aside>{blurb}</aside>",
        "<div class=sidebar><h3>{few}</h3>{links}{blurb*1}</div>",
        "<aside><h3>Related articles</h3>{teaser}{teaser*2}</aside>",
    ],
    "teaser": [
        "<article><h3>{link}</h3><p>{some}</p><a>Read more</a></article>",
        "{links}",
    ],
    "notice": [
        "<div class=notice>{blurb}</div>",
        "<div class=cookie><p>This site uses cookies. {some}</p><button>Accept</button></div>",
    ],
    "advert": [
        "<div class=ad>{blurb}</div>",
        "<div class=ad>Advertisement {link}</div>",
    ],
    "form": [
        "<form>{blurb}<button>{few}</button></form>",
        "<form><label>Subscribe to our newsletter</label><button>Sign up</button></form>",
    ],
    "trimming": [
        "<div class=share>Share{next_link*3}</div>",
        "<p class=meta>{few} {inline}</p>",
    ],
    "comments": [
        "<div id=comments>{comment}{comment*5}</div>",
        "<div id=comments><h3>Comments</h3>{comment}{comment*8}{form*1}</div>",
    ],
    "comment": [
        "<div><b>{few}</b>{paragraph}<a>Reply</a></div>",
        "<article>{link} <time>{few}</time>{paragraph}{paragraph*1}</article>",
        "<li><span>{few}</span> says: {prose}</li>",
    ],
}
_RUN_WORDS = {"few": (1, 3), "some": (3, 14), "many": (10, 90)}
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?:\*(\d+))?\}")


def generate_pages(words: Sequence[str], count: int, seed: int = 0) -> list[str]:
    """Generate ``count`` synthetic HTML pages.

    Boilerplate and article text share a vocabulary, so the words do not leak the label. Half of
    the pages use random tokens in place of ``words`` to simulate an unknown language.
    """
    rng = random.Random(seed)
    random_tokens = [f"{rng.randrange(16 ** rng.randint(2, 8)):x}" for _ in range(5000)]
    vocabularies = [random_tokens, [*map(escape, words), *random_tokens[len(words) :]]]

    def render(template: str, vocabulary: Sequence[str]) -> str:
        def expand_placeholder(match: re.Match) -> str:
            name, max_repeats = match.groups()
            if name in _RUN_WORDS:
                return " ".join(
                    rng.choices(vocabulary, k=rng.randint(*_RUN_WORDS[name]))
                )
            repeats = rng.randint(0, int(max_repeats)) if max_repeats else 1
            return "".join(
                render(rng.choice(_TEMPLATES[name]), vocabulary) for _ in range(repeats)
            )

        return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)

    return [render("{page}", vocabularies[i % 2]) for i in range(count)]
