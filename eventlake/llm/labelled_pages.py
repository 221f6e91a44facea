"""Small web pages, written for this library, whose elements are labelled by hand.

``data-part`` says what an element and everything in it belongs to: ``main``
(the article), ``other`` (menus, adverts, comments and the like) or ``frame``
(what holds both).  Elements without the mark belong to their parent's part.
"""

LABELLED_PAGES = [
    """<html data-part=frame><body><header class="site-header masthead" data-part=other><a href=/>The Harbour News</a>
    <form class=search role=search><input><button>Go</button></form></header>
    <nav class="main-nav menu" role=navigation data-part=other><ul><li><a href=/a>Home</a><li><a href=/b>World</a></ul></nav>
    <main class=content data-part=main><article><h1>Ferry returns after storm</h1><p class=byline>By Ana Ruiz</p>
    <p>The ferry between both islands sailed again on Monday, two days after the storm had damaged its pier and ramps.</p>
    <p>Crews worked at night.</p><h2>Timetable</h2><ul><li>First boat at six in the morning</li><li>Last boat at nine</li></ul>
    <div class="ad advert" data-part=other>Buy two tickets and pay for one.</div><p>More boats follow in spring.</p>
    <section id=comments class="comments comment-list" data-part=other><h3>2 comments</h3><div class=comment><p>I was on that
    boat and it was a very quiet trip, all things considered, with good coffee.</p></div></section></article></main>
    <aside class="sidebar widget" data-part=other><h3>Most read</h3><ul><li><a href=/1>Bridge closed</a></ul></aside>
    <footer class="footer site-footer" data-part=other><p>&copy; Harbour News. All rights reserved.</p></footer></body></html>""",
    """<html data-part=frame><body><div id=cookie-notice class="cookie notice consent banner" role=dialog data-part=other>
    <p>We use cookies to make this site work and to see how people use it.</p><a href=/ok>Accept</a></div>
    <div id=wrapper class="wrapper container"><div class="post entry" data-part=main><h1 class=title>How to repot a fern</h1>
    <p>Take a pot that is a little wider than the old one, and fill a third of it with loose soil.</p>
    <blockquote><p>Never water it at noon.</p></blockquote><table><tr><th>Month</th><th>Water</th></tr><tr><td>May</td><td>
    Twice a week</td></tr></table><figure><figcaption>A fern after one year</figcaption></figure><pre>soil 3, sand 1</pre>
    <form class="newsletter subscribe" data-part=other><p>Get our letter every week, with new plants and tips.</p></form>
    <div class="share social" data-part=other><a href=/t>Share</a> <a href=/f>Send</a></div></div>
    <div id=respond class="comments-area replies" data-part=other><p>Leave a reply, your address stays private.</p></div></div>
    <div id=footer class=bottom data-part=other>Imprint <a href=/i>Contact</a></div></body></html>""",
    """<html data-part=frame><body><ul class="breadcrumb breadcrumbs" data-part=other><li><a href=/>Start</a><li><a href=/x>News</a>
    </ul><div class="alert notice warning" role=alert data-part=other>This site is read only today.</div>
    <article data-part=main><h1>Old mill opens its doors</h1><p>Visitors can see the wheel turn for the first time in years.</p>
    <p>Free entry.</p><p>See the <a href=/m>map of the valley</a> for the way there, or ask at the station on arrival.</p>
    <aside class="related recommended" data-part=other><h4>Related</h4><p><a href=/2>Another mill</a></p></aside>
    <p>It closes in October.</p></article><aside class=ads data-part=other><p>Cheap flour, delivered to your door.</p></aside>
    <footer data-part=other>&copy; 2020 Valley Press<p>Printed at home.</p></footer></body></html>""",
    """<html data-part=frame><body><nav data-part=other><ul><li><a href=/1>One</a></li><li><a href=/2>Two</a></li></ul></nav>
    <div class="ad" data-part=other>New shoes for everyone in town.</div><article data-part=main><h1>A short note</h1><p>Yes.</p>
    <p>Rain fell for an hour.</p></article><div class="advertisement sponsored promo" data-part=other><p>Win a trip.</p></div>
    <section class="comments" data-part=other><p>Nice.</p><p>Thank you for this note, I had waited for it.</p>
    <article class="comment reply"><p>Same here.</p></article></section>
    <footer data-part=other>Made by hand.</footer></body></html>""",
    """<html data-part=frame><body><header data-part=other><h1>My pages</h1><p>Notes about boats</p></header>
    <section class=article-body data-part=main><h2>Varnish</h2><p>Sand the wood first and wipe it with a dry cloth.</p>
    <ol><li>Stir the tin</li><li>Brush with the grain</li></ol><dl><dt>Grain</dt><dd>Lines in the wood</dd></dl></section>
    <div class="popup modal overlay" data-part=other><p>Wait! Before you go, take this gift.</p></div>
    <div id=sidebar data-part=other><p>About me: I live on a boat and write here.</p></div>
    <form data-part=other><p>Your name</p><label>Mail</label></form><footer data-part=other><p>Bye</p></footer></body></html>""",
    """<html data-part=frame><body data-part=main><h1>Plain page</h1><p>This page has only a title and some lines of text.</p>
    <p>Nothing else is here.</p></body></html>""",
    """<html data-part=frame><body data-part=main>Only words stand here, without any element around them at all.</body></html>""",
    """<html data-part=frame><body data-part=main><div><p>Two lines of text in a box.</p><p>Here is the second.</p></div>
    </body></html>""",
    """<html data-part=frame><body><div id=top class="topbar toolbar login" data-part=other><a href=/in>Log in</a></div>
    <div id=page><div id=menu class="menu navbar" data-part=other><a href=/a>Shop</a> <a href=/b>Help</a></div>
    <div id=content class="main story" data-part=main><header><h1>Lights out in the north</h1></header><div><p>A tree fell on a
    line near the lake, and four villages had no power until noon.</p></div><div><p>No one was hurt.</p></div>
    <div class="pagination pager" data-part=other><a href=/2>Next</a></div><div class="tags meta" data-part=other>
    <a href=/p>power</a> <a href=/l>lake</a></div></div><div id=disqus_thread class="discussion comment" data-part=other><p>We lit
    candles and played cards all morning, it was fun.</p></div><div class="copyright legal" data-part=other>Terms apply.</div>
    </div></body></html>""",
    """<html data-part=frame><body><div><div data-part=main><h1>Salt from the bay</h1><p>Workers rake the ponds in August, when
    the sun has dried them for three weeks and the crust is white and firm enough to lift.</p><p>It takes a day.</p>
    <p>Each pond gives about four tons, which are washed, dried again and packed by hand in the village.</p></div></div>
    <div class="footer" data-part=other><a href=/c>Contact</a></div></body></html>""",
    """<html data-part=frame><body><div class=nav data-part=other><a href=/1>News</a> <a href=/2>Sport</a></div><div data-part=main>
    <div><h2>Team wins at home</h2></div><div><p>The hosts scored twice before the break and held on with ten players.</p></div>
    <div><p>The next match is on Sunday.</p><ul><li>Gate opens at noon</li></ul></div></div>
    <footer data-part=other><p>Written by fans.</p></footer></body></html>""",
    """<html data-part=frame><body><table><tr><td class=menu data-part=other><a href=/h>Home</a></td><td data-part=main><h1>Soup of
    the week</h1><p>Cut the leeks in thin rings and let them soften in butter for ten minutes without browning.</p>
    <p>Add stock.</p></td></tr></table></body></html>""",
    """<html data-part=frame><body data-part=main><section><h1>Notes on glass</h1><p>Glass made of sand and ash was green, since both
    hold a little iron, and only later did makers learn to clear it.</p></section><section><h2>Colour</h2><p>Cobalt makes it
    blue.</p></section></body></html>""",
    """<html data-part=frame><body><header class=header data-part=other><p>The daily page for walkers</p></header><article
    data-part=main><header><h1>Over the ridge</h1><p>By Tom Hale</p></header><div><p>The path climbs through pines for an hour
    and then follows the ridge, with the sea on both sides.</p><p>Bring water.</p></div><div class="notice" data-part=other>
    <p>Members read this page without adverts.</p></div></article></body></html>""",
]
