"""Synthetic training data to bootstrap main-text extraction on unlabelled crawls.

Pages of pseudowords get a random layout that uses semantic tags, descriptive class names or opaque
class names, with menus, notices, adverts, forms and comments in and around the article.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.pii_examples import generate_pseudoword

# Maps each page region to its semantic tag and common class names.
_PAGE_REGIONS = {
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer copyright bottom"),
    "sidebar": ("aside", "sidebar widget side-column"),
    "form": ("form", "newsletter search-form subscribe"),
    "notice": (None, "cookie-notice consent alert modal"),
    "advert": (None, "ad ads advert sponsored promo banner"),
    "extra": (None, "share related-posts social tags"),
    "comments": (None, "comments comment-list discussion responses"),
    "article": ("article", "content post entry-content story article-body"),
    "wrapper": ("main", "page container main content-wrap row"),
}
# Boilerplate phrases commonly found around articles.
_BOILERPLATE_PHRASES = (
    "We use cookies.",
    "Subscribe to our newsletter",
    "Advertisement",
    "Share this",
    "© Privacy",
    "Log in",
)


class _PageGenerator:
    """Generates one random page and records its article blocks in ``main_text``."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.style = rng.choices(("tags", "classes", "opaque"), (5, 4, 2))[0]
        self.vocabulary = [generate_pseudoword(rng) for _ in range(80)]
        self.main_text: list[str] = []

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.rng.choices(self.vocabulary, k=self.rng.randint(min_words, max_words))
        ).capitalize()

    def prose(self, max_words: int) -> str:
        return self.words(
            1, self.rng.choice((6, max_words, max_words))
        ) + self.rng.choice((".", ".", ".", ".", "!", ""))

    def some(self, *regions: str, chance: float) -> str:
        selected = [region for region in regions if self.rng.random() < chance]
        return "".join(map(self.boilerplate, self.rng.sample(selected, len(selected))))

    def wrap(self, region: str, inner_html: str) -> str:
        tag, class_names = _PAGE_REGIONS[region]
        if tag and self.style == "tags" and self.rng.random() < 0.85:
            return f"<{tag}>{inner_html}</{tag}>"
        name = (
            f"x{self.rng.randint(0, 99)}"
            if self.style == "opaque"
            else self.rng.choice(class_names.split())
        )
        may_be_paragraph = "<" not in inner_html and self.style != "opaque"
        tag = self.rng.choice(
            ("div", "div", "div", "section", "p" if may_be_paragraph else "div")
        )
        return (
            f'<{tag} {self.rng.choice(("class", "id"))}="{name}">{inner_html}</{tag}>'
        )

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.rng.randint(1, 6))
        ]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.rng.choice((list_html, list_html, " | ".join(links)))

    def blurb(self) -> str:
        text = self.rng.choice(
            ("", f"{self.rng.choice(_BOILERPLATE_PHRASES)} ")
        ) + self.prose(self.rng.choice((15, 15, 60)))
        return self.rng.choice(
            (text, text, f"<p>{text}</p>", f"<h3>{self.words(1, 3)}</h3><p>{text}</p>")
        )

    def comments(self) -> str:
        tag = self.rng.choice(
            ("div", "div", "li", "article" if self.style == "tags" else "div", "")
        )
        class_attr = self.rng.choice(
            ("", "" if self.style == "opaque" else ' class="comment"')
        )
        author_template = self.rng.choice(
            ("", "<b>{} says</b>", '<div><a href="/">{}</a></div>')
        )
        texts = (
            f"{author_template.format(self.words(1, 2))}<p>{self.prose(70)}</p>"
            for _ in range(self.rng.randint(1, 6))
        )
        heading = self.rng.choice(("", "<h2>Comments</h2>", "<h3>3 comments</h3>"))
        return heading + "".join(
            f"<{tag}{class_attr}>{text}</{tag}>" if tag else text for text in texts
        )

    def boilerplate(self, region: str) -> str:
        match region:
            case "menu":
                inner_html = self.links(2)
            case "header":
                tag = self.rng.choice(("h1", "div", "p"))
                inner_html = f"<{tag}>{self.words(1, 8)}</{tag}>" + self.some(
                    "menu", "form", chance=0.4
                )
            case "sidebar" | "extra" | "footer":
                inner_html = "".join(
                    self.rng.choice((self.blurb(), self.links(8)))
                    for _ in range(self.rng.randint(1, 3))
                )
            case "comments":
                inner_html = self.comments()
            case _:
                inner_html = self.blurb()
        return self.wrap(region, inner_html)

    def main(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        first_word, space, rest = text.partition(" ")
        inner_html = (
            f'<a href="/">{first_word}</a>{space}{rest}'
            if self.rng.random() < 0.12
            else text
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def passage(self, paragraph_tag: str) -> str:
        def generate_items(tag: str, max_words: int) -> str:
            return "".join(
                self.main(tag, self.words(1, max_words))
                for _ in range(self.rng.randint(2, 4))
            )

        weights = {
            "text": 24,
            "heading": 3,
            "list": 2,
            "table": 1,
            "quote": 1,
            "other": 1,
            "inset": 3,
        }
        match self.rng.choices(list(weights), weights.values())[0]:
            case "heading":
                return self.main(self.rng.choice(("h2", "h3", "h4")), self.words(1, 8))
            case "list":
                list_tag, item_tag = self.rng.choice(
                    (("ul", "li"), ("ol", "li"), ("dl", "dd"))
                )
                return f"<{list_tag}>{generate_items(item_tag, 20)}</{list_tag}>"
            case "table":
                return f"<table><tr>{generate_items('th', 2)}</tr><tbody><tr>{generate_items('td', 6)}</tr></tbody></table>"
            case "quote":
                return f"<blockquote>{self.main('p', self.prose(40))}</blockquote>"
            case "other":
                return self.main(
                    self.rng.choice(("pre", "blockquote", "figcaption")), self.prose(30)
                )
            case "inset" if self.style != "opaque":
                inset_regions = (
                    "advert",
                    "advert",
                    "sidebar",
                    "extra",
                    "form",
                    "notice",
                    "menu",
                )
                return self.boilerplate(self.rng.choice(inset_regions))
        boilerplate_prefix = (
            f"{self.rng.choice(_BOILERPLATE_PHRASES)} "
            if self.rng.random() < 0.04
            else ""
        )
        return self.main(paragraph_tag, boilerplate_prefix + self.prose(120))

    def article(self, headline: str) -> str:
        header = (
            self.main(self.rng.choice(("h1", "h1", "h1", "h2")), headline)
            if self.rng.random() < 0.85
            else ""
        )
        if header and self.rng.random() < 0.2:
            header = self.wrap("header", header + self.some("extra", chance=0.4))
        paragraph_tag = self.rng.choice(("p", "p", "p", "p", "div"))
        n_passages = self.rng.randint(0, self.rng.choice((2, 8, 20)))
        body = self.main(paragraph_tag, self.prose(120))
        body += "".join(self.passage(paragraph_tag) for _ in range(n_passages))
        body = self.rng.choice(
            (
                body,
                body,
                body,
                f"<section>{body}</section>",
                f'<div class="text">{body}</div>',
            )
        )
        footer = (
            ""
            if self.style == "opaque"
            else self.some("extra", "footer", "comments", "advert", chance=0.12)
        )
        return self.wrap("article", header + body + footer)

    def page(self) -> str:
        headline = self.words(1, 12)
        content = self.some("menu", "advert", chance=0.15) + self.article(headline)
        content += self.some(
            "comments", "sidebar", "extra", "advert", "form", chance=0.3
        )
        if self.rng.random() < 0.03:
            content, self.main_text = "", []
        layouts = (
            content,
            self.wrap("wrapper", content),
            f"<table><tr><td>{content}</td></tr></table>",
        )
        (content,) = self.rng.choices(layouts, (5, 5, 1))
        before = self.some("header", "menu", chance=0.7) + self.some(
            "notice", "advert", "sidebar", chance=0.3
        )
        after = self.some("sidebar", "notice", chance=0.2) + self.some(
            "footer", chance=0.85
        )
        body = before + content + after
        if self.rng.random() < 0.06:
            self.main_text = []
            body = "".join(self.passage("p") for _ in range(self.rng.randint(1, 4)))
        title = self.rng.choice(
            (headline, f"{headline} - {self.words(1, 2)}", self.words(1, 4))
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"


def generate_training_pages(
    spark: SparkSession, n_pages: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate labelled pages for ``train_main_text_model``. Add your own to adapt the model to your sites."""
    rng = random.Random(seed)
    generators = (_PageGenerator(rng) for _ in range(n_pages))
    pages = [
        (generator.page(), "\n".join(generator.main_text)) for generator in generators
    ]
    return spark.createDataFrame(pages, "html string, main_text string")
