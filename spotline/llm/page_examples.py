"""Labelled pages from which the main-text model is trained.

The pages are written for this purpose.  An element marked ``data-main="1"``
belongs to the main text and one marked ``data-main="0"`` does not; both hold
for what is inside, up to the next mark.  Unmarked pages start with 0.
"""

LABELLED_PAGES = (
    """<html><head><title>Harbour news</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/a">
    Boats</a></li></ul></nav><div class="ad">Cheap sails</div><article data-main="1"><h1>Harbour opens</h1><p>The new
    harbour <b>opened</b> today.</p><p>Boats came <a href="/b">early</a>.</p></article><footer>&copy; Harbour</footer>
    </body></html>""",
    """<html><body><header><h1>Daily</h1><a href="/">Home</a></header><div class="cookie-notice"><p>We use cookies.</p>
    <button>Accept</button></div><main data-main="1"><h2>Rain</h2><p>It rained.</p><ul><li>North: much</li><li>South:
    little</li></ul><blockquote><p>So wet.</p></blockquote><div class="advert" data-main="0"><p>Buy umbrellas.</p></div>
    <p>It stopped.</p></main><aside><h3>Related</h3><ul><li><a href="/x">Snow</a></li></ul></aside>
    <section class="comments"><h3>Comments</h3><div class="comment"><p>I got wet.</p></div></section></body></html>""",
    """<html><body><div id="menu"><a href="/1">One</a> <a href="/2">Two</a></div><div class="content" data-main="1">
    <h1>Bread</h1><div><p>Mix and wait.</p></div><table><tr><th>Flour</th><td>500 g</td></tr></table><form data-main="0">
    <label>Mail</label><input><button>Send</button></form><p>Bake.</p><pre>200 degrees</pre></div><div class="sidebar">
    <p>About the baker.</p></div><div id="footer"><p>Imprint</p></div></body></html>""",
    """<html><body><div class="header"><p>Site of the club</p></div><article class="post" data-main="1"><h1>Match</h1>
    <section><h2>First half</h2><p>No goals.</p></section><figure><figcaption>The pitch</figcaption></figure>
    <aside data-main="0"><p>Join the club.</p></aside><p>One goal late.</p><div class="share" data-main="0"><a href="#">
    Share</a></div><nav data-main="0"><a href="/next">Next</a></nav><div id="comments" data-main="0"><p>Well played.</p>
    <ol><li><p>Thanks.</p></li></ol></div><footer data-main="0"><p>By the club</p></footer></article></body></html>""",
    """<html><body><div class="banner">Sale today</div><div><div class="newsletter"><p>Get our letter.</p></div>
    <div class="entry" data-main="1"><p>A short note.</p><dl><dt>When</dt><dd>Noon</dd></dl></div></div>
    <div class="popup notice"><p>Our terms changed.</p></div><div class="footer">Contact</div></body></html>""",
    """<html data-main="1"><body><h1>Plain page</h1><p>Only text here.</p><p>And <i>more</i> text.</p><header
    data-main="0"><p>Top</p></header><div class="sponsored" data-main="0"><p>Paid for.</p></div></body></html>""",
    """<html data-main="1"><body><div><h2>Letter</h2><p>Dear all.</p></div><div class="widget" data-main="0"><p>Weather</p>
    </div><div class="breadcrumb" data-main="0"><a href="/">Top</a></div><div class="alert" data-main="0">Maintenance
    tonight.</div><div class="related" data-main="0"><p>See also.</p></div></body></html>""",
    """<html data-main="1"><body><div class="c1" data-main="0"><a href="/">Start</a> <a href="/a">Tales</a> <a href="/b">Songs</a>
    <a href="/c">Maps</a></div><div class="c2"><h1>Old road</h1><p>The road ran <a href="/d">north</a>.</p><p>Few took it.</p>
    </div><div class="c3" data-main="0"><ul><li><a href="/e">Older</a></li><li><a href="/f">Newer</a></li><li><a href="/g">All
    </a></li></ul></div></body></html>""",
)
