"""Handwritten synthetic HTML templates modelled on real sites, used to evaluate the extractor.

`{n}` is a placeholder for the n-th main content block, and `{other}` for boilerplate text.
"""

MAIN_CONTENT = [
    "How the harbour got its wall",
    "For three centuries the town's boats lay open to every storm that came in from the west.",
    "The first stones were laid in spring, by forty men who worked only between the tides, and who "
    "were paid partly in coin and partly in salted fish.",
    "Building",
    "It took nine years.",
    "Granite from the northern quarry",
    "Oak piles, driven by hand",
    "The wall still stands, although the sea has twice broken through near its outer end.",
]
BOILERPLATE_TEXT = "Our readers tell us that nothing beats a walk by the water on a bright winter morning."
NAV_LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>History</a><li><a href=/c>Contact us</a></ul>"

# Development set: the extractor was tuned on its errors on these templates.
DEV_TEMPLATES = {
    "blog": """<div id=page class=site><header id=masthead class=site-header><p class=site-title><a
        href=/>Coast Notes</a><p class=site-description>Words from the shore</header><nav
        class=main-navigation>{links}</nav><div id=primary class=content-area><main id=main><article
        class="post-17 post type-post status-publish hentry category-social"><header
        class=entry-header><h1 class=entry-title>{0}</h1><div class=entry-meta>Posted on <a
        href=/d>3 May</a></div></header><div class=entry-content><p>{1}<p>{2}<h2>{3}</h2><p>{4} <div
        class=sharedaddy><h3>Share this:</h3>{links}</div></div><footer class=entry-footer> Filed
        under <a href=/h>History</a></footer></article><div id=comments class=comments-area><h2>One
        thought on this</h2><ol class=comment-list><li><article class=comment-body><p>{other}
        </article></ol></div></main></div><aside id=secondary><p>{other}</aside></div>""",
    "wiki": """<div id=content class=mw-body><h1 id=firstHeading>{0}</h1><div id=bodyContent><div
        class=mw-parser-output><p>{1}<div id=toc role=navigation><h2>Contents</h2>{links}</div><h2>
        <span class=mw-headline id=Legal_status>{3}</span></h2><p>{2}<ul><li>{5}<li>{6}</ul><p>{7}
        </div><div id=catlinks>{links}</div></div></div><div id=mw-navigation>{links}</div><div
        id=footer role=contentinfo><ul><li>{other}</ul></div>""",
    "manual": """<div class=related role=navigation>{links}</div><div class=document><div class=body
        role=main><section id=the-wall><h1>{0}</h1><p>{1}<section id=search-and-rescue><h2>{3}</h2>
        <p>{2}<div class="admonition note"><p>{4}</div><div class=highlight><pre><span class=c1>{5}
        </span></pre></div></section></section></div><div class=sphinxsidebar><h3>Quick search
        </h3>{links}</div></div><div class=footer>{other}</div>""",
    "news": """<div class=consent-overlay><p>{other}<button>Agree</button></div><header>{links}
        </header><main><article><h1>{0}</h1><p class=standfirst>{1}<div class=byline>By a reporter
        </div><div class=article__body><p>{2}<div class=ad-unit--mpu><span>Advertisement</span>
        </div><p>{4}<aside class=pull-related><h3>Read next</h3>{links}</aside><p>{7}</div>
        </article><section class=most-read><h2>Most read</h2>{links}</section></main><footer>{other}
        </footer>""",
    "utility classes": """<div class="flex flex-col"><div class="sticky top-0 z-10">{links}</div>
        <div class="mx-auto max-w-2xl"><h1 class="text-3xl font-bold">{0}</h1><div class="prose
        mt-4"><p>{1}<p>{2}<h2>{3}</h2><ul><li>{5}<li>{6}</ul><p>{7}</div></div><div class="border-t
        py-8 text-sm">{links}<p>Made by the sea</div></div>""",
    "old table": """<center><table><tr><td colspan=2><a href=/>The Harbour Pages</a><tr><td
        width=120><a href=/a>Home</a><br><a href=/b>Boats</a><br><a href=/c>Guestbook</a><td><h2>{0}
        </h2><font size=2>{1}<br><br>{2}<br><br>{7}</font><tr><td colspan=2><a href=/m>Mail me</a>
        </table>""",
    "server form": """<form id=aspnetForm><div id=ctl00_Header>{links}</div><div
        id=ctl00_MainContent><h1><span id=ctl00_lblTitle>{0}</span></h1><span id=ctl00_lblBody>
        <p>{1}<p>{2}<p>{7}</p></span></div><div id=ctl00_Footer>{other}</div></form>""",
    "recipe": """<nav>{links}</nav><article><h1>{0}</h1><p>{1}<div class=recipe-card><h2>{3}</h2><ul
        class=ingredients><li><label><input type=checkbox>{5}</label><li>{6}</ul><ol class=steps>
        <li>{2}<li>{4}</ol></div><div class=author-bio><h3>About me</h3><p>{other} </div></article>
        <footer>{links}</footer>""",
    "paper": """<header>{links}</header><main><h1>{0}</h1><section id=abstract><p>{1}</section>
        <section id=related-work><h2>{3}</h2><p>{2}</section><section id=discussion><p>{7}<figure>
        <img src=a.png><figcaption>{5}</figcaption></figure></section></main><div
        id=cookie-law-info-bar><span>{other}<a href=/ok>Accept</a></span></div>""",
    "notice board": """<div class=navbar>{links}</div><div class=container><div class=row><div
        class=col-md-8><h1>{0}</h1><p class=lead>{1}<p>{2}<blockquote><p>{4}</blockquote><p>{7} <div
        class=well><h4>Leave a Comment:</h4><form><button>Submit</button></form></div><div
        class=media><h4><a href=/u>Sam</a></h4>{other}</div></div><div class=col-md-4><div
        class=well><h4>Categories</h4>{links}</div></div></div></div>""",
    "newsletter": """<div class=topBar-x91>{links}</div><article class="newsletter-post post"><div
        class=post-header><h1>{0}</h1><h3 class=subtitle>{4}</h3></div><div class="body markup">
        <p>{1}<div class=subscription-widget-wrap><p>{other}<form><button>Subscribe</button></form>
        </div><p>{2}<p><span>{7}</span></div></article><div class=footer-wrap>{links}</div>""",
    "flat": """<a href=/>Back to the index</a><h1>{0}</h1><p>{1}<p>{2}<h2>{3}</h2><p>{4}<p>{7}<hr><a
        href=/p>Previous</a> | <a href=/n>Next</a>""",
}

# Held-out set: written afterwards and never used for tuning. Do not tune the extractor on these.
HELD_OUT_TEMPLATES = {
    "magazine": """<a class=skip-link href=#main>Skip to content</a><header class=gh-head>{links}
        </header><main id=site-main><article class="article post tag-history"><header
        class="article-header gh-canvas"><h1 class=article-title>{0}</h1><p
        class=article-excerpt>{4} </header><section class="gh-content gh-canvas"><p>{1}<figure
        class="kg-card kg-image-card"><img src=a><figcaption>{5}</figcaption></figure><h2
        id=building>{3}</h2><p>{2}</section></article></main><section class="footer-cta outer">
        <h2>Sign up for more</h2><p>{other} </section><aside class=read-more-wrap>{links}
        </aside>""",
    "government": """<div class=gov-cookie-banner><h2>Cookies on this site</h2><p>{other}</div>
        <header>{links}</header><div class=gov-width-container><div class=gov-breadcrumbs>{links}
        </div><main id=content><div class=gov-grid-row><div class=gov-grid-column-two-thirds><h1>{0}
        </h1><div class=govspeak><p>{1}<div class="application-notice info-notice"><p>{4}</div><ul>
        <li>{5}<li>{6}</ul><p>{7}</div></div><div class=gov-grid-column-one-third><h2>Related
        content</h2>{links}</div></div></main><div class=feedback><h2>Is this page useful?</h2>
        <button>Yes</button></div></div><footer>{other}</footer>""",
    "readme": """<div class=Header>{links}</div><div class=application-main><main><div
        class=repository-content><div class=Layout-main><div id=readme class=Box><article
        class="markdown-body entry-content"><div class=markdown-heading><h1>{0}</h1></div><p>{1}
        <div class=markdown-heading><h2>{3}</h2></div><div class="highlight notranslate"><pre><span
        class=pl-c>{5}</span></pre></div><p>{7}</article></div></div><div class=Layout-sidebar>
        <h2>About</h2><p>{other}</div></div></main></div>""",
    "handbook": """<nav class=navbar>{links}</nav><div class=docPage_a1><aside>{links}</aside><main
        class=docMainContainer_b2><div class=row><div class="col docItemCol_c3"><article><div
        class="theme-doc-markdown markdown"><header><h1>{0}</h1></header><p>{1}<table><thead><tr>
        <th>{3}<th>{4}<tbody><tr><td>{5}<td>{6}</table><p>{7}</div><footer><a href=/e>Edit this page
        </a></footer></article><nav class=pagination-nav>{links}</nav></div><div class="col col--3">
        <div class=tableOfContents_d4>{links}</div></div></div></main></div>""",
    "hosted diary": """<div id=outer-wrapper><div id=header-wrapper><h1 class=title><a href=/>Tides
        </a></h1></div><div id=content-wrapper><div id=main-wrapper><div class="widget Blog"
        id=Blog1><div class="post hentry"><h3 class="post-title entry-title">{0}</h3><div
        class=post-body>{1} <br><br>{2}<br><br>{7}</div><div class=post-footer>Posted by Sam at <a
        href=/t>9:14</a></div></div><div class=comments id=comments><h4>1 comment:</h4><dl><dt><a
        href=/u>Kim</a> said <dd><p>{other}</dl></div></div></div><div id=sidebar-wrapper>
        <h2>Archive</h2>{links}</div>""",
    "portal": """<div id=page-wrapper><div class="region region-header">{links}</div><div
        class="layout-container two-sidebars"><div class="region region-content"><h1
        id=page-title>{0} </h1><div class="node node-article node-promoted"><div
        class=submitted>Submitted by admin </div><div class="field field-name-body
        field-label-hidden"><p>{1}<p>{2}<p>{7}</div></div></div><div class="region
        region-sidebar-first"><h2>Who is online</h2><p>{other}</div></div></div>""",
    "question": """<header class=top-bar>{links}</header><div id=content><div id=question-header>
        <h1><a href=/q>{0}</a></h1></div><div id=mainbar role=main><div class="s-prose
        js-post-body"><p>{1} <p>{2}</div><div class=post-taglist>{links}</div><div class="comments
        js-comments-container"><ul><li><span class=comment-copy>{other}</span></ul></div></div><div
        id=sidebar>{links}</div>""",
    "generated names": """<div id=root><div class="a b c"><div class="l m">{links}</div><article>
        <div class=l><section><div class="gn go gp"><h1 class="pw-post-title gt">{0}</h1><p
        class="pw-post-body-paragraph lv">{1}<blockquote class=mt><p class=lv>{4}</blockquote><p
        class=lv>{2}</div></section></div></article><div class="ab ca"><h2>More from this writer
        </h2><div class=qq><a href=/x><h2>Ten walks</h2><p>{other}</p></a></div></div></div>
        </div>""",
    "press release": """<div class=masthead>{links}</div><div class=wrapper><div class=release>
        <h1>{0} </h1><h2>{4}</h2><div class=release-body><p><strong>{1}</strong><p>{2}<p>{7}</div>
        </div><div class=contact-card><h3>Press office</h3><a href=/m>Write to us</a></div></div>
        <div class=bottom-bar><small>All rights reserved</small></div>""",
    "answers": """<nav>{links}</nav><main><h1>{0}</h1><p>{1}<details id=cookies><summary>{3}
        </summary><p>{2}</details><details id=login-help><summary>{5}</summary><p>{7}</details>
        </main><div role=dialog class=chat-widget><p>{other}</div>""",
    "wire story": """<div id=top-nav>{links}</div><div class=leaderboard-ad>Advertisement</div><div
        class=story><h1 class=headline>{0}</h1><div class=story-text><div class=paragraph>{1}</div>
        <div class=paragraph>{2}</div><div class=inline-promo><p>{other}</div><div
        class=paragraph>{7}</div></div></div><div class=trending><h2>Trending</h2><ol><li><a
        href=/1>{other}</a></ol></div>""",
    "book chapter": """<div class=navheader><table><tr><td><a href=/p>Prev</a><td><a href=/n>Next
        </a></table></div><div class=chapter><div class=titlepage><h2 class=title>{0}</h2></div>
        <p>{1}<div class=sect1 id=SHARE-LOCKS><h3>{3}</h3><p>{2}<dl class=variablelist><dt>{5}<dd>
        <p>{7}</dl></div></div><div class=navfooter><table><tr><td><a href=/p>Prev</a><td>The quarry
        </table></div>""",
}


def page_and_blocks(layout: str) -> tuple[str, list[str]]:
    expected_blocks = [
        block for n, block in enumerate(MAIN_CONTENT) if f"{{{n}}}" in layout
    ]
    return (
        layout.format(*MAIN_CONTENT, other=BOILERPLATE_TEXT, links=NAV_LINKS),
        expected_blocks,
    )
