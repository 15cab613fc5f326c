"""Labelled page layouts on which the main-text field is trained.

The pages are made up for training.  Blocks of the article start with ``+``,
all others with ``-``.
"""

from __future__ import annotations

import random

MENU = "<nav class='menu main-nav'><ul><li><a href=/>-Home</a></li><li><a href=/a>-News of today</a></li><li><a href=/b>-Contact</a></ul></nav>"
OTHERS = [
    "<header class='site-header'><div class=logo>-Daily Paper</div></header>",
    "<div id=topbar class='header top'><span>-Sign in</span></div>",
    "<div class='ad banner'>-{text}</div>",
    "<div class='advert sponsored promo'><p>-{text}</p></div>",
    "<aside class=sidebar><h3>-Most read</h3><ul><li><a href=/x>-{text}</a></li></ul></aside>",
    "<div class='sidebar widget related'><h4>-Related</h4><p>-{text}</p></div>",
    "<div class='cookie notice consent banner' role=dialog><p>-{text}</p></div>",
    "<form class='newsletter subscribe'><p>-{text}</p><label>-Your mail</label><input name=q></form>",
    "<div class='share social'><a href=/s>-Share this</a></div>",
]
ENDS = [
    "<section id=comments class='comments'><h3>-Comments</h3><div class=comment><p>-{text}</p></div><div class='comment reply'><p>-{text}</p></div></section>",
    "<div class='comment-list comments'><ul><li class=comment>-{text}</li></ul></div>",
    "<footer class=footer><p>-{text}</p><small>-All rights reserved</small></footer>",
    "<footer>-&copy; paper.example &middot; {text}</footer>",
    "<div id=footer class='footer copyright'>-{text}</div>",
]
BODIES = [
    ("<article>", "</article>"), ("<main><article class='post entry'>", "</article></main>"), ("<main id=content>", "</main>"),
    ("<div class='content article body'>", "</div>"), ("<div class=post-content>", "</div>"), ("<div id=story class='entry text'>", "</div>"),
]


def labelled_layouts(pages: int = 120, seed: int = 7) -> list[str]:
    """Pages put together from the parts above with texts of many lengths."""
    rng = random.Random(seed)

    def text(least: int, most: int) -> str:
        words = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice([".", ".", "!!", ""])

    def filled(part: str) -> str:
        while "{text}" in part:
            part = part.replace("{text}", text(1, 40), 1)
        return part

    made = []
    for _ in range(pages):
        before = rng.sample(OTHERS, rng.randint(0, 4))
        opening, closing = rng.choice(BODIES)
        body = [f"<h1>+{text(1, 12)}</h1>"] * rng.randint(0, 1)
        for _ in range(rng.randint(1, 9)):
            kind = rng.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre"])
            body.append(f"<{kind}>+{text(1, rng.choice([3, 12, 90]))}</{kind}>")
            if rng.random() < 0.12:
                body.append(filled(rng.choice(OTHERS[2:])))
        inside = filled(rng.choice(ENDS[:2])) if rng.random() < 0.2 else ""
        after = [filled(x) for x in rng.sample(ENDS, rng.randint(1, 3))]
        made.append("<html><body>" + MENU * rng.randint(0, 1) + "".join(map(filled, before)) + opening + "".join(body) + inside + closing + "".join(after) + "</body></html>")
    return made
