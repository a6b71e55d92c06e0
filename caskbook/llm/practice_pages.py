"""Made-up web pages with known main text, to train the block labeller on.

Pages differ in markup, naming, order and length.  Their words are random, apart from those that menus,
notices and footers typically use, so that the labeller learns from build and context instead of topics.
"""

from __future__ import annotations

import random

MARK = "answer"
"""A class name that tells the trainer, never the labeller, what belongs to the main text."""

# Names that page authors give to the parts of a page.
PARTS = {
    "nav": "nav navbar menu topnav breadcrumb navigation links",
    "header": "header masthead top branding site logo",
    "aside": "sidebar widget aside related recommended more popular",
    "ad": "ad ads advert advertisement sponsored promo banner",
    "notice": "cookie consent notice alert gdpr popup modal",
    "form": "form search login subscribe newsletter signup contact",
    "comments": "comments comment replies discussion responses respond",
    "share": "share social buttons tags meta byline",
    "footer": "footer bottom copyright legal colophon credits",
}
MAIN = "content post entry article story text body main page"
# Words that such parts often hold, in the four languages of the corpus.
USUAL = (
    "home menu login search contact about privacy terms cookies accept subscribe newsletter share comment reply copyright rights reserved "
    "advertisement sponsored related more accueil recherche connexion mentions partager commentaires publicité startseite suche anmelden "
    "impressum datenschutz kommentare anzeige inicio buscar entrar privacidad compartir comentarios publicidad © | »"
).split()
SEMANTIC = {"nav": "nav", "header": "header", "aside": "aside", "form": "form", "footer": "footer", "comments": "section"}
_LETTERS = "eeeeaaaiiooutnsrhldcmpgbfvwkjzxqéèüñßç"


def _random_words(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(_LETTERS, k=rng.randint(2, 10))) + rng.choice(["", "", "", "", ",", ".", "###"]) for _ in range(count)]


_WORDS = _random_words(20_000)


class _Writer:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def words(self, least: int, most: int, usual: float = 0.0) -> str:
        rng = self.rng
        words = rng.choices(_WORDS, k=int(least * (most / least) ** rng.random()))
        if usual:
            words = [rng.choice(USUAL) if rng.random() < usual else word for word in words]
        return " ".join(words).capitalize()

    def element(self, tag: str, inner: str, names: str = "") -> str:
        return f'<{tag} class="{names}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"

    def links(self) -> str:
        rng = self.rng
        items = [f'<a href="#">{self.words(1, 6, 0.3)}</a>' for _ in range(rng.randint(2, 12))]
        if rng.random() < 0.6:
            return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        return rng.choice([" ", " | ", ""]).join(items) if rng.random() < 0.5 else "".join(f"<div>{i}</div>" for i in items)

    def part(self, kind: str) -> str:
        """A part of the page that is not main text."""
        rng = self.rng
        prose = lambda: self.words(3, 40, 0.15)
        inner = {
            "nav": self.links,
            "header": lambda: rng.choice(["", f"<h1>{self.words(1, 4)}</h1>", f"<p>{self.words(2, 8)}</p>"]) + self.links(),
            "aside": lambda: f"<h3>{self.words(1, 4, 0.3)}</h3>" + (self.links() if rng.random() < 0.6 else f"<p>{prose()}</p>"),
            "ad": lambda: prose() if rng.random() < 0.6 else f'<p>{prose()}</p><a href="#">{self.words(1, 4)}</a>',
            "notice": lambda: f"<p>{self.words(4, 40, 0.3)}</p>" + rng.choice(["", '<a href="#">Ok</a>']),
            "form": lambda: f"<label>{self.words(1, 3, 0.5)}</label><input><p>{self.words(2, 12, 0.4)}</p>",
            "comments": lambda: f"<h3>{self.words(1, 3, 0.5)}</h3>" + "".join(self.comment() for _ in range(rng.randint(1, 8))),
            "share": lambda: self.links() if rng.random() < 0.5 else self.words(1, 8, 0.4),
            "footer": lambda: f"&copy; {self.words(2, 14, 0.3)}" if rng.random() < 0.5 else f"<p>{self.words(3, 25, 0.3)}</p>" + self.links(),
        }[kind]()
        names = PARTS[kind].split()
        if kind in SEMANTIC and rng.random() < 0.6:
            needs_name = kind == "comments" or rng.random() < 0.4
            return self.element(SEMANTIC[kind], inner, rng.choice(names) if needs_name else "")
        return self.element(rng.choice(["div", "div", "section", "ul" if kind == "nav" and inner.startswith("<li") else "div"]), inner, " ".join(rng.sample(names, rng.randint(1, 2))))

    def comment(self) -> str:
        text = f"<p>{self.words(1, 80)}</p>"
        tag, names = self.rng.choice([("div", "comment"), ("li", "comment"), ("article", "comment"), ("div", "reply"), ("div", "")])
        return self.element(tag, text, names)

    def main(self) -> str:
        """The main text, with a few other parts in between."""
        rng = self.rng
        blocks = [f'<h1 class="{MARK}">{self.words(1, 14)}</h1>'] if rng.random() < 0.85 else []
        for _ in range(int(60 ** rng.random())):
            kind = rng.random()
            text = lambda: self.words(1, 150)
            if kind < 0.8:
                blocks.append(f'<p class="{MARK}">{text()}</p>' if rng.random() < 0.9 else f'<div class="{MARK}">{text()}</div>')
            elif kind < 0.87:
                blocks.append(f'<h2 class="{MARK}">{self.words(1, 8)}</h2>')
            elif kind < 0.92:
                blocks.append("<ul>" + "".join(f'<li class="{MARK}">{self.words(1, 20)}</li>' for _ in range(rng.randint(1, 6))) + "</ul>")
            elif kind < 0.95:
                blocks.append(f'<blockquote><p class="{MARK}">{text()}</p></blockquote>')
            elif kind < 0.97:
                blocks.append("<table><tr>" + "".join(f'<td class="{MARK}">{self.words(1, 4)}</td>' for _ in range(rng.randint(2, 8))) + "</tr></table>")
            else:
                blocks.append(self.part(rng.choice(["ad", "share", "aside", "form", "notice"])))
        if rng.random() < 0.15:
            blocks.append(self.part(rng.choice(["share", "comments"])))
        if rng.random() < 0.1:
            blocks.insert(0, self.part("share"))
        names = rng.choice(MAIN.split())
        inner = "".join(blocks)
        kind = rng.random()
        if kind < 0.55:
            return self.element(rng.choice(["article", "article", "main"]), inner, names if rng.random() < 0.3 else "")
        return self.element("div", inner, names) if kind < 0.95 else inner

    def page(self) -> str:
        rng = self.rng
        kinds = lambda *choices: [self.part(k) for k in choices if rng.random() < 0.5]
        top = kinds("header", "nav", "notice", "ad", "form", "aside")
        bottom = kinds("share", "comments", "aside", "ad", "form", "notice", "nav", "footer")
        if rng.random() < 0.3:
            rng.shuffle(top)
        body = "".join([*top, self.main(), *bottom])
        return f"<html><body>{self.element('div', body, 'wrapper') if rng.random() < 0.3 else body}</body></html>"


def practice_page(seed: int) -> str:
    """The page of this number; its main blocks have ``MARK`` as their class."""
    return _Writer(random.Random(seed)).page()
