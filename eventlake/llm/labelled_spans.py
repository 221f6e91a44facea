"""Labelled examples that the personal-data model learns from.

All names, numbers and addresses below are made up.  Every context of a kind
is combined with every span of that kind, so the model sees each format with
and without words that speak for it.
"""

from __future__ import annotations

from itertools import product

# Personal data in other forms than the plain ones: (contexts, spans) by kind.
PERSONAL = {
    "email": (
        ["Write to {} for details.", "my mail: {}", "Contact {} before Friday", "{}", "maintained by {} since then"],
        [
            "anna.berg (at) lakeside (dot) org", "j_doe [at] example.com", "tom at harbour dot net",
            "info(at)old-mill.de", "lee.wong [@] campus [dot] edu", "maria at mail dot example dot com",
        ],
    ),
    "ip": (
        ["blocked host {} again", "server {} did not answer", "from {} at noon", "{}", "login from address {} failed"],
        [
            "203[.]0[.]113[.]7", "198(.)51(.)100(.)23", "192 dot 0 dot 2 dot 44", "2001:db8:0:0:8:800:200c:417a",
            "2001:db8::ff00:42:8329", "fe80::1ff:fe23:4567:890a",
        ],
    ),
    "card": (
        ["card {} expires in May", "charged to my Amex {} twice", "credit card: {}", "paid with {} online", "{}"],
        ["3782 822463 10005", "371449635398431", "3056 930902 5904", "38520000023237", "4222222222222"],
    ),
    "phone": (
        ["Call {} after six", "phone: {}", "Tel. {} or write", "reach me on {} any time", "{}", "my mobile is {}, thanks"],
        ["(310) 555-0142", "212-555-0187", "415.555.0110", "0049 30 901820 77", "030 5550 1420", "1-800-555-0199", "617 555 0133"],
    ),
}
# What looks alike but names nobody: texts whose candidates are all wrong.
OTHER = {
    "email": (
        ["We met {} today.", "{}", "look {} first", "write {} then"],
        ["at noon dot matrix", "sat at home dot and", "people (at) work.", "stay at sea dot by dot"],
    ),
    "ip": (
        ["started at {} sharp", "{}", "lap time {} was best", "verse {} says", "it took {} to run", "ratio {} of parts"],
        ["12:30:45", "10:15:00:25", "1:2:3", "08:00:15", "ab:cd:ef", "00:1a:2b:3c:4d:5e"],
    ),
    "card": (
        ["order {} was shipped", "invoice no. {} is due", "ISBN {} in print", "tracking id {}", "{}", "row {} of the table", "id={} ok"],
        ["9783161484100", "1649871234567", "20220412093015", "123456789012345", "978-3-16-148410-0", "0000000000000", "82736450192837",
         "bd7c062a371449635398431dd8a", "x3714496353984310d", "f-82736450192837.log"],
    ),
    "phone": (
        [
            "order {} was shipped", "invoice no. {} is due", "id {} not found", "total {} units", "pages {} of it",
            "between {} they met", "ISBN {} in print", "$ {} in all", "build {} passed", "{}",
        ],
        [
            "2022-04-12 09", "1998 2004 2011", "20220412", "12.04.2022 10", "10 20 30 40", "1234567", "100000000", "3.14159265",
            "c062a2125550187dd8a", "e91015550142b3", "img_6175550133.png", "0-306-40615-2", "1649871234", "2019-2022 1", "15 000 000",
        ],
    ),
}


def labelled_texts() -> list[tuple[str, str, bool]]:
    """(text, kind, whether its candidates of that kind are personal data)."""
    return [
        (context.format(span), kind, label)
        for label, examples in ((True, PERSONAL), (False, OTHER))
        for kind, (contexts, spans) in examples.items()
        for context, span in product(contexts, spans)
    ]
