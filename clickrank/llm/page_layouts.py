"""Generate synthetic pages in common layouts, labelled with their main text, to train an extractor.

Pages that can be labelled from their own markup are all well structured. These pages cover the
other cases: layouts marked only by class names, unmarked layouts and table layouts, with comments
and ads beside or inside the article. A few pages have no article. Many have misleading markup: a
section about "side" effects, a form around the whole page, a "comment" class in a code listing.
"""

import random
from collections.abc import Iterator

from clickrank.llm.kernels.names import LAYOUT_WORDS

STYLES = ("tags", "tags", "classes", "classes", "bare", "table")
# Container elements in an article, mapped to their child tags.
COMPOUND_BLOCKS = {
    "figure": ["figcaption"],
    "details": ["summary", "p"],
    "dl": ["dt", "dd"] * 2,
}
# Common class and id keywords for each page region.
NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead",
    "footer": "footer foot contentinfo copyright legal disclaimer",
    "sidebar": "aside sidebar side rail complementary",
    "related": "related recommended teaser",
    "share": "share sharing social byline bio meta tags",
    "notice": "notice cookie cookies consent gdpr alert banner dialog modal popup",
    "ad": "ad ads advert adverts advertisement promo sponsor sponsored",
    "form": "form search login newsletter subscribe subscription signup",
    "comments": "comment comments discussion reply replies",
    "story": "content post entry story text article main",
}
BOILERPLATE_NAMES = " ".join(
    NAMES[region] for region in NAMES if region not in ("header", "story")
).split()
# Boilerplate keywords that can also be article topics.
TOPICS = (
    "navigation menu pagination toolbar foot copyright legal disclaimer side rail related "
    "recommended share social meta tags notice cookie cookies consent gdpr alert banner dialog "
    "modal form search login discussion reply replies responses"
).split()
# Headings for comment threads and related-page links; {} is the comment count.
THREAD_TITLES = (
    "{} comments|{} comment|Comments|Comments ({})|Reader comments|Reader comments ({})|"
    "User comments|{} responses|{} replies|Leave a reply|Leave a comment|Add a comment|"
    "Kommentare|{} Kommentare|Comentarios|{} comentarios|Commentaires|{} commentaires"
).split("|")
TEASER_TITLES = [
    f"{adjective} {noun}"
    for adjective in ("Related", "Popular", "Recent", "More")
    for noun in ("articles", "posts", "stories")
]


def example_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (html, main text) for `count` pages. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    for i in range(count):
        page = _PageGenerator(rng, STYLES[i % len(STYLES)])
        yield page.html(), "\n".join(page.main_lines)


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str) -> None:
        self.chance, self.style = rng, style
        self.main_lines: list[str] = []

    def html(self) -> str:
        if self.chance.random() < 0.06:
            tag = self.chance.choice(["p", "br"])
            return "".join(self.line(tag, 40) for _ in range(self.chance.randint(1, 3)))
        if self.style == "bare" and self.chance.random() < 0.2:
            top_links, bottom_links = self.chance.choices(
                ["", self.link(4), self.links()], k=2
            )
            return f"{top_links}{self.line('h1', 10)}{self.section('', 'p')}<hr>{bottom_links}"
        menu = self.part("nav", "menu", self.links())
        header = self.part(
            "header",
            "header",
            self.link(3) + self.maybe(0.4, f"<p>{self.words(8)}</p>"),
        )
        notice = self.maybe(0.4, self.part("div", "notice", self.blurb()))
        sidebar = self.part(
            "aside",
            "sidebar",
            self.title() + self.maybe(0.5, self.blurb()) + self.links(8),
        )
        controls = f"<p>{self.words(12)}</p><input><button>{self.words(2)}</button>"
        controls = self.maybe(0.5, f"<label>{self.words(3)}</label>") + controls
        form = f"<form>{self.title()}{controls}</form>"
        footer = self.part(
            "footer", "footer", self.blurb() + self.maybe(0.5, self.links())
        )
        if self.style in ("tags", "classes") and self.chance.random() < 0.15:
            about = self.part(
                "aside", "sidebar", f"{self.title(1)}<p>{self.words(150)}</p>"
            )
            regions = [header, menu, about, form, footer, self.comments()]
            return "".join(
                self.chance.sample(regions, self.chance.choice([1, 1, 2, 4]))
            )
        main_column = (
            self.advert(0.3)
            + self.article()
            + self.maybe(0.3, self.teasers())
            + self.maybe(0.5, self.comments())
            + self.maybe(0.3, form)
        )
        columns = [
            self.chance.choice([main_column, self.part("main", "story", main_column)]),
            self.maybe(0.7, sidebar) or self.maybe(self.style == "table", self.links()),
        ]
        self.chance.shuffle(columns)
        if self.style == "table":
            content = "<table><tr><td>{}</td><td>{}</td></tr></table>".format(*columns)
        else:
            content = self.chance.choice(["{}{}", "<div>{}{}</div>"]).format(*columns)
        body = (
            notice
            + self.maybe(0.7, header)
            + menu
            + self.advert(0.4)
            + content
            + self.insets(in_article=False)
            + self.maybe(0.9, footer)
        )
        variants = [
            f"<form>{body}</form>",
            f"<div {self.misleading()}>{body}</div>",
            main_column,
        ]
        return "<body>" + self.chance.choice(
            [body] * 7 + [f"<div>{body}</div>"] * 2 + variants
        )

    def article(self) -> str:
        heading_tag = self.chance.choice(["h1"] * 7 + ["h2", "h2", ""])
        headline = self.line(heading_tag, 10) if heading_tag else ""
        if self.style == "tags" and self.chance.random() < 0.3:
            headline = f"<header>{headline}</header>"
        elif self.chance.random() < 0.2:
            headline = self.part(
                "div", "header" if heading_tag == "h1" else "", headline
            )
        headline += self.maybe(0.1 * (heading_tag == "h1"), self.heading("2 comments"))
        tag = self.chance.choice(["p"] * 6 + ["div", "br"])
        wrapper = self.chance.choice(["", "", "section", "section", "div"])
        if self.chance.random() < 0.3:
            n_lines = self.chance.choice([1, 1, 2, 3, 5] * 3 + [80])
            text = "".join(
                self.line("p", self.chance.choice([2, 20, 200])) for _ in range(n_lines)
            )
        else:
            text = "".join(
                self.section(wrapper, tag) for _ in range(self.chance.choice([1, 2, 5]))
            )
        wrapped = [f"<div>{text}</div>", self.part("div", "story", text)]
        text = self.chance.choice([text, text, *wrapped])
        text += self.maybe(
            0.3, self.part("div", "share", self.title(0.3) + self.links())
        )
        text += self.maybe(0.2, self.comments(announced=1))
        if self.chance.random() < 0.1:
            return f"<div>{headline}{self.part('article', 'story', text)}</div>"
        return self.part(
            self.chance.choice(["article"] * 3 + ["main"]), "story", headline + text
        )

    def section(self, wrapper: str, tag: str) -> str:
        title = ""
        if self.chance.random() < 0.5:
            topic = " ".join(
                self.about(self.chance.choice([*TOPICS, *TOPICS[-4:] * 5]))
            )
            self.main_lines.append(topic.capitalize())
            title = self.heading(topic.capitalize())
        text = title + "".join(
            self.block(tag) for _ in range(self.chance.choice([1, 1, 2, 3, 5]))
        )
        ad_links = self.chance.choice([self.link(9), self.links()])
        text += self.maybe(0.25, self.part("div", "ad", ad_links))
        text += self.insets(in_article=True)
        attr = self.chance.choice(["", self.named("story"), *[self.misleading()] * 3])
        return f"<{wrapper} {attr}>{text}</{wrapper}>" if wrapper else text

    def insets(self, in_article: bool) -> str:
        count = (
            self.chance.choice([0, 0, 3, 9]) if self.style in ("tags", "classes") else 0
        )
        return "".join(self.inset(in_article) for _ in range(count))

    def inset(self, in_article: bool) -> str:
        """Generate boilerplate that differs from article text only by its tag, class or id."""
        keyword = self.chance.choice(BOILERPLATE_NAMES)
        # Within an article, an id or a topic combined with an unknown word usually names a section.
        is_topic = in_article and keyword in TOPICS
        attr_name = (
            "class" if is_topic else self.chance.choice(["class", "class", "id"])
        )
        vocabularies = [BOILERPLATE_NAMES, NAMES["story"].split()]
        if not (is_topic or in_article and attr_name == "id"):
            vocabularies.append([self.rare_word()])
        words = [keyword, self.chance.choice(self.chance.choice(vocabularies))]
        words = self.chance.choice([[keyword], words, words[::-1]])
        attr = f'{attr_name}="{"-".join(words)}{self.layout_word()}"'
        tag = self.chance.choice(
            [f"div {attr}"] * 50 + "aside footer form nav dialog".split()
        )
        text = self.words(self.chance.choice([6, 6, 40]))
        return f"<{tag}>{self.title(0.2)}<p>{text}</p></{tag.split()[0]}>"

    def block(self, default_tag: str) -> str:
        tag = self.chance.choice(
            [default_tag] * 14
            + "h2 h3 blockquote pre ul ol table figure details dl a".split()
        )
        if tag in COMPOUND_BLOCKS:
            children = "".join(
                self.line(child_tag, 20) for child_tag in COMPOUND_BLOCKS[tag]
            )
            return f"<{tag}>{children}</{tag}>"
        if tag == "a":
            intro = self.line("p", 40)
            titles = [self.words(6) for _ in range(3)]
            self.main_lines += titles
            template = self.chance.choice(
                ["<p>{}<p>{}<p>{}", "<ul><li>{}<li>{}<li>{}</ul>"]
            )
            links = template.format(*[f'<a href="/">{title}</a>' for title in titles])
            return intro + links + self.line("p", 40)
        if tag == "pre":
            comment = self.words(6)
            code = self.maybe(0.7, self.words(20))
            self.main_lines.append(f"{comment} {code}".strip())
            css_class = "-".join(
                self.about(self.chance.choice(["comment", "meta", "tag", "keyword"]))
            )
            return f'<pre><code><span class="{css_class}">{comment}</span> {code}</code></pre>'
        if tag in ("ul", "ol"):
            return f"<{tag}>{''.join(self.line('li', 15) for _ in range(3))}</{tag}>"
        if tag == "table":
            rows = (
                f"<tr>{self.line(cell, 4)}{self.line(cell, 4)}</tr>"
                for cell in ("th", "td")
            )
            return f"<table>{''.join(rows)}</table>"
        return self.line(
            tag, 8 if tag in ("h2", "h3") else self.chance.choice([4, 30, 80, 200])
        )

    def comments(self, announced: float = 0.3) -> str:
        tag = self.chance.choice(["div", "article"])
        posts = [
            self.part(tag, "", f"<div>{self.link(2)}</div><p>{self.words(60)}</p>")
            for _ in range(self.chance.randint(1, 6))
        ]
        if self.chance.random() >= announced:
            return self.part("div", "comments", self.title() + "".join(posts))
        if self.chance.random() < 0.3:
            posts = [f"<p>{self.words(60)}</p>" for _ in posts]
        thread = self.heading(
            self.chance.choice(THREAD_TITLES).format(len(posts))
        ) + "".join(posts)
        templates = ["{}", "<section>{}</section>", self.part("div", "comments", "{}")]
        return self.chance.choice(templates).format(thread)

    def teasers(self) -> str:
        previews = [
            self.part(
                "article", "", f"{self.heading(self.link(8))}<p>{self.words(30)}</p>"
            )
            for _ in range(self.chance.randint(2, 5))
        ]
        title = self.chance.choice(
            [self.title(), self.heading(self.chance.choice(TEASER_TITLES))]
        )
        return self.part("section", "related", title + "".join(previews))

    def line(self, tag: str, max_words: int) -> str:
        text = self.words(max_words)
        link_text = self.maybe(0.15 * (tag != "h1"), self.words(4))
        self.main_lines.append(f"{text} {link_text}".strip())
        if self.chance.random() < 0.1:
            first, _, rest = text.partition(" ")
            css_class = "-".join(
                self.about(self.chance.choice(["label", "comment", *TOPICS]))
            )
            text = f'<span class="{css_class}">{first}</span> {rest}'
        inner_html = (
            f'{text} {self.maybe(0.08, self.intrusion())} <a href="/">{link_text}</a>'
        )
        return f"{inner_html}<br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"

    def part(self, tag: str, region: str, inner_html: str) -> str:
        if self.style == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        is_named = (
            region and self.style in ("tags", "classes") and self.chance.random() < 0.85
        )
        random_attr = self.maybe(0.5, f'class="{self.rare_word()}{self.layout_word()}"')
        return (
            f"<div {self.named(region) if is_named else random_attr}>{inner_html}</div>"
        )

    def named(self, region: str) -> str:
        name, prefix = self.chance.choices(NAMES[region].split(), k=2)
        name = self.chance.choice(
            [name, f"{prefix}-{name}", f"{self.rare_word()}-{name}"]
        )
        name += self.layout_word()
        return f'{self.chance.choice(["class", "class", "id"])}="{name}"'

    def misleading(self) -> str:
        if self.chance.random() < 0.3:
            return f'id="{self.chance.choice(BOILERPLATE_NAMES)}-{self.rare_word()}"'
        words = self.about(self.chance.choice(TOPICS))
        return f'{self.chance.choice(["id", "id", "class"][: len(words) + 1])}="{"-".join(words)}"'

    def about(self, topic: str) -> list[str]:
        keyword = self.chance.choice([topic] * 4 + [self.rare_word()])
        words = [keyword, *[self.rare_word() for _ in range(self.chance.randint(0, 2))]]
        return self.chance.sample(words, len(words))

    def layout_word(self) -> str:
        return self.maybe(0.4, f"-{self.chance.choice(LAYOUT_WORDS)}")

    def intrusion(self) -> str:
        tag = self.chance.choice(["button", *[f"span {self.named('ad')}"] * 3])
        return f"<{tag}>{self.words(6)}</{tag.split()[0]}>"

    def advert(self, probability: float) -> str:
        ad_content = self.chance.choice([self.link(9), self.blurb()])
        variants = [self.part("div", "ad", ad_content)] * 3 + [
            f'<p class="ad">{self.words(20)}</p>'
        ]
        return self.maybe(probability, self.chance.choice(variants))

    def blurb(self) -> str:
        template = self.chance.choice(["{} {}", "<p>{} {}</p>"])
        return template.format(self.words(25), self.maybe(0.6, self.link(3)))

    def links(self, max_words: int = 2) -> str:
        links = [self.link(max_words) for _ in range(self.chance.randint(2, 7))]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.chance.choice(
            [" | ".join(links), "<br>".join(links), list_html, list_html]
        )

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def title(self, probability: float = 0.6) -> str:
        return self.maybe(probability, self.heading(self.words(3)))

    def heading(self, text: str) -> str:
        tag = self.chance.choice(["h2", "h3", "h3", "h4"])
        return f"<{tag}>{text}</{tag}>"

    def words(self, max_words: int) -> str:
        lengths = [
            self.chance.randint(2, 9) for _ in range(self.chance.randint(1, max_words))
        ]
        return " ".join(
            "".join(self.chance.choices("aeioulmnrst", k=length)) for length in lengths
        )

    def rare_word(self) -> str:
        return "".join(self.chance.choices("aeioulmnrst", k=8))

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.chance.random() < probability else ""
