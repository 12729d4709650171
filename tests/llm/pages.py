"""Generate synthetic web pages with random layouts, along with their expected article text."""

from __future__ import annotations

import random
import string

from tests.llm.texts import generate_text

STYLES = ("semantic", "named", "opaque", "unique", "bare", "table")

_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}
_WRAPPER_NAMES = (
    "container",
    "layout sidebar-right",
    "page ads-enabled",
    "content-sidebar-wrap",
    "row",
)


class RandomPage:
    """A page's ``html`` and expected article ``blocks``. ``style`` controls how markup indicates container roles."""

    def __init__(self, style: str, seed: int):
        self._style = style
        self._draw = random.Random(f"{style}{seed}")
        self._names = {}
        self.blocks: list[str] = []
        article = self._box("story", self._story())
        columns = [
            article + self._maybe(self._comments()),
            self._maybe(self._sidebar()),
        ]
        self._draw.shuffle(columns)
        if style == "table":
            content = (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</tr></table>"
            )
        else:
            content = self._box(self._draw.choice(_WRAPPER_NAMES), "".join(columns))
        header = self._box(
            "header",
            f"<a href='/'>{self._words(1, 3)}</a>"
            + self._box("menu", self._links(4, 12)),
        )
        notice = self._box(
            "notice",
            f"<p>{self._words(12, 35)} <a href='/terms'>{self._words(1, 2)}</a></p>",
        )
        form = f"<form><p>{self._words(5, 15)}</p><input name='mail'><button>{self._words(1, 2)}</button></form>"
        footer = self._box(
            "footer", self._links(2, 6) + f"<p>&copy; {self._words(5, 30)}</p>"
        )
        self.html = f"<html><body>{self._maybe(notice)}{header}{content}{self._maybe(form)}{footer}</body></html>"

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self._draw.getrandbits(40), self._draw.randint(min_words, max_words)
        )

    def _maybe(self, markup: str, probability: float = 0.6) -> str:
        return markup if self._draw.random() < probability else ""

    def _box(self, role: str, content: str) -> str:
        if self._style == "semantic" and role in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[role]}>{content}</{_SEMANTIC_TAGS[role]}>"
        if self._style in ("bare", "table"):
            return f"<div>{content}</div>"
        if self._style in ("opaque", "unique"):
            random_class = "".join(self._draw.choices(string.ascii_lowercase, k=6))
            role = (
                self._names.setdefault(role, random_class)
                if self._style == "opaque"
                else random_class
            )
        return f'<div class="{role}">{content}</div>'

    def _links(self, min_links: int, max_links: int) -> str:
        count = self._draw.randint(min_links, max_links)
        return (
            "<ul>"
            + "".join(
                f"<li><a href='/x'>{self._words(1, 5)}</a></li>" for _ in range(count)
            )
            + "</ul>"
        )

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        self.blocks.append(self._words(min_words, max_words))
        words = self.blocks[-1].split()
        if len(words) > 12 and self._draw.random() < 0.3:
            words[4], words[6] = f"<a href='/more'>{words[4]}", f"{words[6]}</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _passage(self) -> str:
        random_value = self._draw.random()
        if random_value < 0.1:
            return (
                "<ul>"
                + "".join(
                    self._block("li", 2, 10) for _ in range(self._draw.randint(2, 5))
                )
                + "</ul>"
            )
        if random_value < 0.15:
            rows = (
                "<tr>" + self._block("td", 1, 3) + self._block("td", 1, 3) + "</tr>"
                for _ in range(3)
            )
            return f"<table>{''.join(rows)}</table>"
        if random_value < 0.2:
            return f"<blockquote>{self._block('p', 8, 30)}</blockquote>"
        return (
            self._block("p", 3, 12)
            if random_value < 0.35
            else self._block("p", 20, 110)
        )

    def _story(self) -> str:
        parts = [self._block(self._draw.choice(["h1", "h1", "h2"]), 3, 10)]
        wrap_sections = self._draw.random() < 0.4
        for section_index in range(self._draw.randint(1, 4)):
            if section_index:
                parts.append(
                    self._maybe(
                        self._box("advert", f"<a href='/buy'>{self._words(4, 14)}</a>"),
                        0.4,
                    )
                )
            section = (
                self._block("h3", 2, 6)
                if section_index and self._draw.random() < 0.6
                else ""
            )
            section += self._block("p", 20, 110) + "".join(
                self._passage() for _ in range(self._draw.randint(0, 4))
            )
            parts.append(self._box("part", section) if wrap_sections else section)
        return "".join(parts)

    def _comments(self) -> str:
        comments = (
            self._box(
                "comment",
                f"<a href='/user'>{self._words(1, 2)}</a><p>{self._words(8, 70)}</p>",
            )
            for _ in range(self._draw.randint(1, 10))
        )
        return self._box("comments", f"<h3>{self._words(1, 2)}</h3>{''.join(comments)}")

    def _sidebar(self) -> str:
        about = self._maybe(f"<p>{self._words(15, 50)}</p>")
        return self._box(
            "sidebar", f"<h3>{self._words(1, 2)}</h3>{about}{self._links(3, 8)}"
        )
