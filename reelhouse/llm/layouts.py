"""Data augmentation for the extractor: real articles rendered in random layouts with labelled main content.

Pages with ``<article>`` or ``<main>`` can be labelled automatically, but a model trained only on those would overfit
to these tags. Rendering their text in other common layouts makes it learn the remaining features.
"""

from html import escape
from random import Random

from reelhouse.llm.dom import HINTS, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_LINK_ONLY_HINTS = ("navigation", "social")
_NEUTRAL_CLASS_NAMES = ("", "", "box", "col", "inner", "row", "wrap")


class LayoutGenerator:
    """Renders one article's text blocks in random layouts, sampling boilerplate text from the same article."""

    def __init__(self, blocks: list[str], rng: Random) -> None:
        self._blocks = blocks
        self._words = " ".join(blocks).split()
        self._random = rng

    def page(self) -> str:
        """Generate the HTML for one page with a random layout."""
        content = (
            self._some("navigation", "advert", "notice", chance=0.2) + self._article()
        )
        content += self._some(
            "social", "advert", "sidebar", "form", chance=0.2
        ) + self._some("comments", chance=0.5)
        if self._chance(0.5):
            content = self._pick(
                f"<main>{content}</main>",
                self._named("content", content),
                self._plain(content),
            )
        content = (
            self._some("sidebar", chance=0.25)
            + content
            + self._some("sidebar", chance=0.4)
        )
        body = (
            self._some("notice", "header", "navigation", "advert", chance=0.6) + content
        )
        body += self._some("advert", "form", "notice", chance=0.2) + self._some(
            "footer", chance=0.8
        )
        return self._pick(
            body, body, body, self._plain(body), self._plain(body), self._misnamed(body)
        )

    def _article(self) -> str:
        blocks = [self._block() for _ in range(self._pick(1, 1, 2, 3, 5, 8, 15, 40))]
        for kind in ("advert", "social", "sidebar", "form", "notice", "navigation"):
            blocks.insert(
                self._random.randint(0, len(blocks)), self._some(kind, chance=0.12)
            )
        body = "".join(blocks)
        body = self._pick(
            body,
            body,
            self._named("content", body),
            self._plain(body),
            f"<section>{body}</section>",
        )
        title = f"<h1>{self._phrase(1, 14)}</h1>"
        inner = (
            self._pick(title, title, title, title, f"<header>{title}</header>", "")
            + body
        )
        inner += self._some("footer", "comments", chance=0.2)
        label_attr = f' {LABEL_ATTRIBUTE}="1"'
        landmarks = [
            f"<{tag}{label_attr}>{inner}</{tag}>"
            for tag in ("article", "article", "main")
        ]
        table = f"<table><tr><td>{self._links()}</td><td{label_attr}>{inner}</td></tr></table>"
        return self._pick(
            *landmarks,
            self._named("content", inner, label_attr),
            self._plain(inner, label_attr),
            table,
        )

    def _block(self) -> str:
        text = self._paragraph()
        if self._chance(0.65):
            return f"<p>{text}</p>"
        items = [self._phrase(1, 12) for _ in range(self._random.randint(2, 5))]
        return self._pick(
            f"<p>{self._phrase(1, 3)}</p>",
            f"<p>{self._phrase(2, 30)} {self._link()} {self._phrase(1, 20)}</p>",
            f'<p>{text} <span class="{self._hint("advert")}" {LABEL_ATTRIBUTE}="0">{self._phrase(1, 6)}</span></p>',
            f"<h2>{self._phrase(1, 8)}</h2>",
            f"<ul><li>{'<li>'.join(items)}</ul>",
            f"<table><tr><td>{'<td>'.join(items)}<tr><td>{'<td>'.join(items)}</table>",
            f"<blockquote><p>{text}</p></blockquote>",
            f"<figure><img><figcaption>{self._phrase(2, 12)}</figcaption></figure>",
            self._plain(text),
            f"{text}<br>",
        )

    def _some(self, *kinds: str, chance: float) -> str:
        shuffled = self._random.sample(kinds, len(kinds))
        return "".join(
            self._boilerplate(kind) for kind in shuffled if self._chance(chance)
        )

    def _boilerplate(self, kind: str) -> str:
        heading = self._pick("", f"<h3>{self._phrase(1, 3)}</h3>")
        if kind in _LINK_ONLY_HINTS:
            inner = self._links()
        elif kind == "comments":
            inner = heading + self._comments()
        elif kind == "header":
            inner = self._pick(
                f"<h1>{self._phrase(1, 4)}</h1>", self._link(), self._phrase(1, 8)
            )
            inner += self._pick("", self._links(), f"<p>{self._phrase(3, 12)}</p>")
        else:
            prose = (
                self._phrase(1, 25),
                f"<p>{self._paragraph()}</p>",
                f"<p>{self._phrase(3, 25)} {self._link()}</p>",
            )
            inner = heading + self._pick(*prose, self._links())
            inner += self._pick("", "", self._links(), "<button>OK</button>")
        label_attr = f' {LABEL_ATTRIBUTE}="0"'
        if kind in _SEMANTIC_TAGS and self._chance(0.5):
            return (
                f"<{_SEMANTIC_TAGS[kind]}{label_attr}>{inner}</{_SEMANTIC_TAGS[kind]}>"
            )
        if kind in _LINK_ONLY_HINTS and self._chance(0.4):
            return self._plain(inner, label_attr)
        return self._named(kind, inner, label_attr)

    def _comments(self) -> str:
        inner = self._pick("", self._plain("{author}")) + self._pick(
            "<p>{text}", "{text}"
        )
        template = self._pick(
            self._named("comments", inner),
            self._plain(inner),
            f"<article>{inner}</article>",
        )
        count = self._pick(1, 1, 2, 2, 4, 12, 30)
        return "".join(
            template.format(author=self._phrase(1, 3), text=self._paragraph())
            for _ in range(count)
        )

    def _misnamed(self, body: str) -> str:
        """Wrap a page in a div with a misleading class name, or surround it with boilerplate that has no hints."""
        if "<h1>" in body and self._chance(0.3):
            return f'<div class="has-{self._hint(self._pick("sidebar", "navigation", "advert"))}">{body}</div>'
        header, footer = (
            self._pick(self._phrase(2, 20), f"{self._phrase(2, 12)} {self._link()}")
            for _ in range(2)
        )
        return self._plain(header) + body + self._plain(footer)

    def _named(self, kind: str, inner: str, label_attr: str = "") -> str:
        return f'<div {self._pick("class", "id")}="{self._hint(kind)}"{label_attr}>{inner}</div>'

    def _hint(self, kind: str) -> str:
        return self._pick("", "", "", "site-", "post-") + self._pick(
            *HINTS[kind].split()
        )

    def _plain(self, inner: str, label_attr: str = "") -> str:
        return f'<div class="{self._pick(*_NEUTRAL_CLASS_NAMES)}"{label_attr}>{inner}</div>'

    def _links(self) -> str:
        links = [self._link() for _ in range(self._random.randint(2, 9))]
        return self._pick(
            f"<ul><li>{'<li>'.join(links)}</ul>", self._pick(" | ", " ").join(links)
        )

    def _link(self) -> str:
        return f'<a href="/">{self._phrase(1, self._pick(1, 3, 8))}</a>'

    def _paragraph(self) -> str:
        return escape(self._pick(*self._blocks))

    def _phrase(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self._random.choices(
                    self._words, k=self._random.randint(min_words, max_words)
                )
            )
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
