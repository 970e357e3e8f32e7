"""Synthetic board list pages."""

from collections.abc import Mapping


def make_page_html(
    stock_id: str, titles: Mapping[str, str], display_time: str = "03-01 10:00"
) -> str:
    """Return the HTML for a board page listing the given post IDs and titles in order."""
    return "".join(
        f'<div class="articleh"><span></span><span></span>'
        f'<span><a href="/news,{stock_id},{post_id}.html" title="{title}"></a></span>'
        f'<span><a href="u"><font>n</font></a></span><span>{display_time}</span></div>'
        for post_id, title in titles.items()
    )
