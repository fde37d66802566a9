"""Small labelled pages that the block classifier learns from. All of them are made up.

Each page is a list of ``(markup, main)`` pieces in page order; ``main`` tells whether the
piece's text belongs to the article. ``{n}`` stands for n invented words.
"""

from __future__ import annotations

import re

NAV = [("<nav><ul><li><a href=/a>{1}</a></li><li><a href=/b>{2}</a></li><li><a href=/c>{1}</a></li></ul></nav>", False)]
FOOTER = [("<footer>&copy; {4}. {6}</footer>", False)]

LABELLED_PAGES = [
    NAV + [("<div class=ad>{12}</div>", False), ("<article><h1>{7}</h1>", True), ("<p>{40}</p>", True), ("<p>{2}</p>", True),
           ("<p>{90}</p>", True), ("<p>{1}</p></article>", True)] + FOOTER,
    NAV + [("<div class=ad>{30}</div>", False), ("<article><h1>{3}</h1><p>{1}</p></article>", True)] + FOOTER,
    [("<header><a href=/>{2}</a><p>{9}</p></header>", False), ("<main><h1>{5}</h1>", True), ("<p>{60}</p>", True),
     ("<ul><li>{5}</li>", True), ("<li>{8}</li></ul>", True), ("<form><label>{3}</label><p>{14}</p></form>", False),
     ("<p>{35} <a href=/x>{4}</a> {10}</p></main>", True), ("<aside><h3>{2}</h3><p>{45}</p></aside>", False)] + FOOTER,
    [("<div class=menu><a href=/a>{1}</a> <a href=/b>{1}</a></div>", False), ("<div id=content><h1>{6}</h1>", True),
     ("<p>{55}</p>", True), ("<p>{25}</p>", True), ("<p>{70}</p></div>", True),
     ("<div class=comments><h3>{2}</h3><p>{28}</p><p>{50}</p></div>", False), ("<div class=footer>{8}</div>", False)],
    [("<div><a href=/1>{2}</a></div><div><a href=/2>{3}</a></div>", False), ("<div><p>{80}</p>", True),
     ("<p>{30}</p>", True), ("<p>{65}</p></div>", True), ("<div><a href=/3>{4}</a> <a href=/4>{3}</a></div>", False),
     ("<div>{3}</div>", False)],
    [("<div class=cookie-notice><p>{25}</p><button>{2}</button></div>", False), ("<article><h2>{4}</h2>", True),
     ("<p>{18}</p>", True), ("<div class=sidebar><p>{60}</p></div>", False), ("<blockquote>{12}</blockquote>", True),
     ("<table><tr><td>{2}</td><td>{3}</td></tr></table>", True), ("<section class=comments><p>{33}</p></section>", False),
     ("<p>{4}</p></article>", True), ("<div class=related><a href=/r>{8}</a></div>", False)] + FOOTER,
    [("<p>{75}</p>", True), ("<p>{45}</p>", True), ("<p><a href=/n>{5}</a></p>", False)],
    [("<header class=page><h2>{4}</h2></header>", False), ("<article><header><h1>{9}</h1></header>", True),
     ("<p>{50} <a href=/y>{2}</a></p>", True), ("<p><a href=/z>{6}</a></p>", True), ("<h2>{3}</h2>", True), ("<p>{22}</p></article>", True)]
    + FOOTER,
    NAV + [("<article><h1>{4}</h1>", True), ("<p>{20}</p>", True), ("<p>{3}", True)],
    [("<article><p>{2}</p></article>", True)],
    [("<main><h1>{2}</h1>", True), ("<p>{11}</p></main>", True)],
    NAV + [("<article><p>{1}</p></article>", True)],
    NAV + [("<article><p>{30}</p></article>", True)],
    NAV + [("<main><p>{120}</p></main>", True)],
    [("<article><h1>{5}</h1>", True), ("<p>{40}</p>", True), ("<p><a href=/l>{6}</a></p>", True), ("<p>{25}</p></article>", True)],
    [("<article><p>{50}</p>", True), ("<p><a href=/l>{3}</a></p>", True), ("<p>{2}", True)],
    [("<p>{4}</p><p>{40}</p>", False), ("<article><p>{60}</p>", True), ("<p>{2}</p><p>{30}</p></article>", True),
     ("<p>{35}</p><p>{3}</p>", False)],
    [("<p>{3}</p>", False), ("<article><p>{1}</p></article>", True), ("<p>{40}</p><p>{1}</p>", False)],
    [("<form><div><h1>{4}</h1>", True), ("<p>{50}</p></div></form>", True)],
    [("<div class=menu><a href=/a>{2}</a></div>", False), ("<div><h1>{5}</h1>", True), ("<p>{20}</p>", True), ("<p>{35}</p></div>", True)],
]


def pieces_with_words(page: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """The page's pieces with words in place; every main word starts with ``m``."""
    def fill(markup: str, main: bool) -> str:
        return re.sub(r"\{(\d+)\}", lambda m: " ".join(["main" if main else "other"] * int(m[1])), markup)

    return [(fill(markup, main), main) for markup, main in page]
