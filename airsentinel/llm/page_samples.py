"""Invented web pages whose main text is known, for layouts that no page at hand may have.

None uses `article` or `main`. Their main text has headings, paragraphs, lists, tables and quotes;
around it are menus, notices, side columns, reader comments and footers.
"""

from __future__ import annotations

import random

WORDS = ("river stone market winter letter garden bridge music paper window island harvest lantern copper "
         "journey season village engine forest mountain the a of in and with under after from by").split()


def _text(rng: random.Random, low: int, high: int, end: str = "") -> str:
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(low, high))).capitalize() + end


def invented_page(rng: random.Random) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks."""
    main: set[str] = set()

    def kept(low: int, high: int, end: str = "") -> str:
        main.add(text := _text(rng, low, high, end))
        return text

    def links(n: int) -> str:
        return "".join(f"<li><a href='/{i}'>{_text(rng, 1, 3)}</a></li>" for i in range(n))

    def part() -> str:
        kind = rng.choice("pppplltqh")
        if kind == "l":
            return "<ul>" + "".join(f"<li>{kept(2, 12)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        if kind == "t":
            return "<table>" + "".join(f"<tr><td>{kept(1, 3)}</td><td>{kept(1, 4)}</td></tr>" for _ in range(3)) + "</table>"
        if kind == "q":
            return f"<blockquote>{kept(8, 25, '.')}</blockquote>"
        return f"<h2>{kept(2, 6)}</h2>" if kind == "h" else f"<p>{kept(15, 70, '.')}</p>"

    box = rng.choice(["<div>", "<div class='content'>", "<div class='post-body'>", "<div id='c1'>", "<section>"])
    body = f"{box}<h1>{kept(3, 8)}</h1>{''.join(part() for _ in range(rng.randint(3, 9)))}</{box[1:].split()[0].strip('>')}>"
    comments = "".join(f"<div class='comment'><b>{_text(rng, 1, 2)}</b><p>{_text(rng, 5, 40, '.')}</p></div>"
                       for _ in range(rng.randint(0, 4)))
    return (f"<html><body><div class='{rng.choice(['top', 'site-header', 'nav'])}'><ul>{links(5)}</ul></div>"
            f"<div class='{rng.choice(['cookie-notice', 'banner'])}'>{_text(rng, 6, 20, '.')}</div>{body}"
            f"<div class='{rng.choice(['comments', 'replies'])}'>{comments}</div>"
            f"<div class='sidebar'><h3>{_text(rng, 1, 3)}</h3><ul>{links(4)}</ul></div>"
            f"<div class='footer'>{_text(rng, 4, 12)} <a href='/'>{_text(rng, 1, 2)}</a></div></body></html>"), main
