"""Labelled web pages to train the article model on.

The pages are invented: layouts that sites commonly use, filled with drawn
words. Blocks of the article carry ``data-label="text"``; everything else on a
page is surroundings.
"""

from __future__ import annotations

import random

_WORDS = "time road water house light paper garden river window story market winter letter music doctor people morning summer village machine number question history science answer bridge silver forest engine kitchen".split()


class _Writer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        return " ".join(self.rng.choices(_WORDS, k=self.rng.randint(least, most))).capitalize()

    def prose(self, least: int = 1, most: int = 6) -> str:
        said = [self.words(4, 18) + self.rng.choice(["", ", " + self.words(3, 8).lower()]) + "." for _ in range(self.rng.randint(least, most))]
        if self.rng.random() < 0.3:
            said.insert(0, f'<a href="/x">{self.words(1, 3)}</a>')
        return " ".join(said)

    def links(self, n: int, tag: str = "li") -> str:
        return "".join(f'<{tag}><a href="/{k}">{self.words(1, 3)}</a></{tag}>' for k in range(n))

    def pick(self, *options):
        return self.rng.choice(options)

    def menu(self) -> str:
        links = self.links(self.rng.randint(2, 9))
        return self.pick(
            f"<nav><ul>{links}</ul></nav>", f'<div class="menu"><ul>{links}</ul></div>', f"<ul>{links}</ul>",
            f'<div id="navbar">{self.links(5, "span")}</div>', f'<div class="breadcrumbs">{self.links(3, "span")}</div>',
            f'<table class="topnav"><tr>{self.links(5, "td")}</tr></table>', "",
        )

    def head(self) -> str:
        inner = f"<h1>{self.words(1, 3)}</h1><p>{self.words(3, 9)}</p>"
        return self.pick(
            f"<header>{inner}{self.menu()}</header>", f'<div class="site-header">{inner}</div>{self.menu()}', self.menu(),
            f'<div id="masthead">{self.words(1, 4)}</div>{self.menu()}', f"<header><p>{self.prose(1, 2)}</p></header>",
        )

    def notice(self) -> str:
        said = self.prose(1, 3)
        return self.pick(
            "", "", f'<div class="cookie-banner"><p>{said}</p><button>OK</button></div>', f'<div id="consent">{said}</div>',
            f'<p class="notice">{said}</p>', f'<div role="alert">{said}</div>', f'<dialog><p>{said}</p></dialog>', f'<div class="notice">{said}</div>',
        )

    def advert(self) -> str:
        said = self.prose(1, 3)
        return self.pick(
            "", f'<div class="ad">{said}</div>', f'<div class="ad"><p>{said}</p></div>', f'<aside class="promo"><p>{said}</p></aside>',
            f'<div class="sponsored-box"><h3>{self.words(2, 5)}</h3><p>{said}</p></div>', f'<ins class="adsbygoogle">{said}</ins>',
            f'<div id="advert-top">{said}</div>', f'<section class="advertisement"><p>{said}</p></section>',
        )

    def form(self) -> str:
        return self.pick(
            "", f'<form action="/s"><label>{self.words(1, 3)}</label><input name="q"><button>Go</button></form>',
            f'<div class="newsletter"><p>{self.prose(1, 2)}</p><form><input><button>Send</button></form></div>',
            f"<form><fieldset><p>{self.prose(1, 3)}</p><label>{self.words(1, 2)}</label></fieldset></form>",
        )

    def side(self) -> str:
        inner = f"<h3>{self.words(1, 3)}</h3><ul>{self.links(4)}</ul><p>{self.prose(1, 4)}</p>"
        return self.pick(
            "", f"<aside>{inner}</aside>", f'<div class="sidebar">{inner}</div>', f'<div id="secondary"><div class="widget">{inner}</div></div>',
            f'<div class="related"><h3>{self.words(1, 3)}</h3><ul>{self.links(5)}</ul></div>', f"<aside><p>{self.prose(2, 5)}</p></aside>",
        )

    def comments(self) -> str:
        said = [self.prose(1, 5) for _ in range(self.rng.randint(1, 5))]
        return self.pick(
            "", '<section id="comments"><h2>Comments</h2>' + "".join(f"<article><p>{x}</p></article>" for x in said) + "</section>",
            '<div class="comments">' + "".join(f'<div class="comment"><b>{self.words(1, 2)}</b><p>{x}</p></div>' for x in said) + "</div>",
            '<ol class="commentlist">' + "".join(f"<li><p>{x}</p></li>" for x in said) + "</ol>",
            '<section class="comments">' + "".join(f"<p>{x}</p>" for x in said) + "</section>",
            '<div id="reader-replies"><h3>Replies</h3>' + "".join(f"<div>{x}</div>" for x in said) + "</div>",
        )

    def foot(self) -> str:
        said = f"&copy; {self.words(1, 3)} &middot; {self.prose(1, 2)}"
        return self.pick(
            f"<footer>{said}</footer>", f"<footer><p>{said}</p><ul>{self.links(4)}</ul></footer>", f'<div id="footer">{said}</div>',
            f'<div class="copyright">{said}</div>', f'<div class="site-footer"><p>{said}</p></div>',
        )

    def block(self) -> str:
        t = 'data-label="text"'
        return self.pick(
            *[f"<p {t}>{self.prose()}</p>"] * 6, *[f"<p {t}>{self.words(1, 4)}.</p>"] * 2, f"<h2 {t}>{self.words(2, 6)}</h2>", f"<h3 {t}>{self.words(1, 6)}</h3>",
            f"<p {t}><b>{self.prose(1, 2)}<br>", f"<blockquote {t}><p>{self.prose()}</p></blockquote>", f"<pre {t}>{self.words(3, 20)}</pre>",
            f"<ul {t}>" + "".join(f"<li>{self.words(2, 12)}</li>" for _ in range(3)) + "</ul>", f"<div {t}>{self.prose()}</div>",
            f"<table {t}><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr></table>",
            f"<figure {t}><img src=x><figcaption>{self.words(3, 9)}.</figcaption></figure>",
        )

    def article(self) -> str:
        title = f'<h1 data-label="text">{self.words(2, 9)}</h1>'
        blocks = [self.block() for _ in range(self.pick(1, 2, 3, 6, 10, 16))]
        if self.rng.random() < 0.4:
            share = f'<div class="share"><ul>{self.links(3)}</ul></div>'
            blocks.insert(self.rng.randrange(len(blocks) + 1), self.pick(share, self.advert(), self.form(), self.side(), self.comments(), self.notice()))
        text = "".join(blocks)
        return self.pick(
            *[f"<article>{title}{text}</article>"] * 3, f"<main>{title}{text}</main>", f"<main><article>{title}{text}</article></main>",
            f'<article><header>{title}</header>{text}</article>', f'<div id="content">{title}{text}</div>',
            f'<div class="post">{title}<div class="entry-content">{text}</div></div>', f'<div class="x1">{title}<div class="x2">{text}</div></div>',
            f'<section class="story-body">{title}{text}</section>', f"<div>{title}{text}</div>",
            f"<table><tr><td><ul>{self.links(4)}</ul></td><td>{title}{text}</td></tr></table>",
        )

    def page(self) -> str:
        middle = self.article() + self.pick(self.comments(), self.side() + self.comments(), self.comments() + self.side())
        if self.rng.random() < 0.4:
            middle = f'<div class="{self.pick("wrapper", "page", "container", "layout")}">{self.side()}{middle}</div>'
        body = self.notice() + self.head() + self.advert() + middle + self.form() + self.notice() + self.foot()
        return f"<!DOCTYPE html><html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>"


def labelled_pages(pages: int = 250, seed: int = 3) -> list[str]:
    writer = _Writer(seed)
    return [writer.page() for _ in range(pages)]
