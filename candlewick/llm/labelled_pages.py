"""Synthetic pages with hand-labelled lines: 1 for content and 0 for boilerplate.

They give the line model training examples of each boilerplate type, even if a corpus sample has none.
"""

LABELLED_PAGES = [
    [
        (0, "Skip to main content"),
        (0, "Home"),
        (0, "News"),
        (0, "About us"),
        (0, "Contact"),
        (
            1,
            "The harbour reopened on Monday after three weeks of repairs to the outer wall.",
        ),
        (
            1,
            "Fishing crews, who had been landing their catch further up the coast, were relieved.",
        ),
        (1, "What happens next"),
        (
            1,
            "Engineers will return in the spring to inspect the joints and dredge the channel.",
        ),
        (0, "Share this article"),
        (0, "Previous | Next"),
        (0, "© 2021 Coastal Courier. All rights reserved."),
    ],
    [
        (0, "This site uses cookies to improve your experience."),
        (0, "Accept"),
        (0, "Recipes > Soups > Winter"),
        (
            1,
            "Soften the onions in butter over a low flame until they begin to turn golden.",
        ),
        (1, "Stir well."),
        (
            1,
            "Add the stock and the lentils, then leave the pan to simmer for 25 minutes",
        ),
        (1, "The soup keeps for three days and tastes better on the second."),
        (0, "* * * * *"),
        (0, "Subscribe to our newsletter for weekly recipes."),
        (0, "Privacy Policy | Terms of Use | Sitemap | Careers"),
    ],
    [
        (0, "BUY NOW AND SAVE BIG ON EVERYTHING IN STORE!!"),
        (
            0,
            "LIMITED OFFER ENDS AT MIDNIGHT TONIGHT SO DO NOT MISS THIS CHANCE TO WIN.",
        ),
        (
            0,
            "cheap cheap cheap cheap watches watches watches watches sale sale sale sale.",
        ),
        (
            0,
            "best### price$$$ click*** here&&& today%%% only### free$$$ gift*** inside.",
        ),
        (
            0,
            "deal deal deal deal deal deal deal deal deal deal deal deal deal deal deal deal",
        ),
        (
            0,
            "shoes | boots | sandals | slippers | trainers | socks | laces | polish | bags.",
        ),
    ],
    [
        (
            1,
            "Die Brücke wurde im Jahr 1897 gebaut und seither zweimal vollständig erneuert.",
        ),
        (0, "12:04 17/03/2020 4,211 0 17 (3) 99.2 -- 14 / 250"),
        (1, "Le marché se tient chaque samedi sur la place, même lorsqu'il pleut."),
        (0, "CLICK HERE TO DOWNLOAD THE FREE APP NOW."),
        (1, "El río nace en la sierra y cruza tres provincias antes de llegar al mar."),
        (0, "Please enable JavaScript to view the comments."),
        (1, "Nobody answered."),
        (
            1,
            "She waited by the door a little longer and then walked back down the hill.",
        ),
    ],
    [
        (0, "Log in"),
        (0, "Register"),
        (0, "My account"),
        (0, "Basket (0)"),
        (0, "Sort by price"),
        (0, "Add to basket"),
        (0, "Add to basket"),
        (0, "1 2 3 4 5 ... 48"),
        (0, "Back to top"),
    ],
    [
        (
            1,
            "we tried the older version first and the screen still went blank after a few minutes",
        ),
        (
            1,
            "in the end a loose cable turned out to be the cause, so check that before the rest",
        ),
    ],
    [
        (
            1,
            "Glaciers store most of the fresh water on the planet and feed rivers through summer",
        )
    ],
]
