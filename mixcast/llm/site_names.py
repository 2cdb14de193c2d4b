"""Names of sites that a corpus leaves out, and of sites that it keeps, as a table to learn from.

The names are written by hand, after the kinds of sites there are.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

BLOCKED = """
adult video, adult chat, adult toys, adult movies, adult dating, adult cams, adult stories, xxx movies, xxx videos, xxx tube, xxx photos, porn tube, porn videos, porn stars, free porn, hot porn
sex cams, sex chat, sex videos, sex shop, sex stories, sex dating, live sex, live cams, hot cams, cam girls, hot girls, nude girls, nude photos, nude cams, naked girls, escort service, escort girls, local escorts, erotic massage, erotic stories
dating hookup, hookup tonight, local hookup, hot singles, meet singles, milf dating, fetish videos, webcam girls, webcam sex, strip poker, strip club, hentai tube, hentai movies, amateur porn, teen webcam
online casino, live casino, best casino, casino bonus, casino games, mobile casino, royal casino, casino slots, casino jackpot, vegas casino, crypto casino, lucky casino, casino club, casino spins
sports betting, online betting, betting tips, betting odds, best bets, sure bets, live bets, daily bets, bets today, bet bonus, bet online, super bet, bet win, poker bonus, online poker, poker win, poker room, poker chips
slots jackpot, free slots, slots win, lucky slots, mega slots, free spins, lucky spins, roulette spins, roulette win, blackjack online, bingo cash, bingo bonus, online bingo, gambling tips, online gambling, lottery winner, lotto win, lotto jackpot, mega jackpot, win jackpot, win cash, win money, win prizes, big win
diet pills, sleeping pills, pills online, buy pills, pills shop, discount pills, weight loss pills, blue pills, pain pills, buy viagra, cheap viagra, viagra online, generic viagra, buy cialis, cialis online, cheap cialis, generic cialis, buy xanax, xanax online, buy tramadol, tramadol online, buy valium, buy steroids, steroids shop
pharmacy discount, online pharmacy, cheap pharmacy, canada pharmacy, cheap meds, meds online, generic meds, discount meds, weight loss miracle, miracle cure, miracle diet, keto pills, fat burner, belly fat burner, hair loss cure, male enhancement, enhancement pills, buy kratom, no prescription, detox miracle
link farm, spam links, spam mail, spam bot, spam sender, spam tools, bulk mail sender, bulk email, content farm, click farm, bot farm, farm links, traffic farm, like farm, account farm
ad server, ads server, ads network, popup ads, banner ads, ads click, ads media, ads delivery, ads sync, smart ads, mobile ads, video ads, ad network, ad exchange, ad click, ad track, click track, pixel track, track pixel, track click, track visitors, click tracker, pixel tracker, ad tracker, user tracker, banner exchange, banner click, popup click, ad pixel
traffic exchange, buy traffic, cheap traffic, traffic bot, seo backlinks, buy backlinks, cheap backlinks, seo links, link exchange, buy links, buy followers, cheap followers, free followers, buy likes, free likes, cheap likes, buy reviews, fake reviews, buy views, buy subscribers
fast loans, payday loan, payday loans, quick loans, instant loans, cheap loans, bad credit loans, cash loans, cash advance, fast cash, quick cash, instant cash, easy cash, free cash, easy money, fast money, quick money, free money, get rich quick, get rich, rich quick, cheap credit, bad credit, credit repair fast, debt relief fast
crypto doubler, bitcoin doubler, free bitcoin, free crypto, crypto profit, bitcoin profit, crypto signals, forex signals, forex robot, forex profit, binary options, passive profit, double your money, crypto giveaway, bitcoin giveaway, instant profit
free gift cards, gift card generator, free prizes, claim prizes, claim reward, free reward, win iphone, free iphone, free laptop, free vouchers, claim bonus, free bonus, instant winner, lucky winner, survey rewards, prize winner
warez download, free warez, crack keygen, crack download, game cracks, keygen download, serial keys, serial crack, free serials, torrent movies, torrent games, torrent download, free torrent, pirated software, pirated movies, pirate movies, cracked games, cracked software, nulled scripts, nulled themes
free hacks, game hacks, hack tool, hack account, password hack, cheat hacks, aimbot download, malware host, malware download, virus download, phishing login, phishing kit, login verify account, verify account, account verify now, stolen cards, fake login, botnet rental, exploit kit
fake watches, replica watches, replica bags, fake bags, replica shoes, cheap replica, fake passport, fake diploma, buy diploma, fake degree, buy essays, cheap essays, cheap cigarettes, cheap handbags, cheap jerseys, cheap sunglasses, luxury replica, fake documents, buy passport, counterfeit money
"""
ALLOWED = """
daily news, world news, local news, evening news, city news, business news, science news, news today, news archive, morning post, daily post, weather report, weather today, weather maps, weekly review, daily journal, press release, press review, radio news, election results
science journal, science museum, science blog, science today, nature magazine, nature reserve, nature photos, nature trust, history archive, history museum, history today, local history, family history, ancient history, art history, public library, city library, library catalog, digital library, library archive
art museum, art gallery, art school, modern art, folk art, art supplies, photo gallery, photo archive, city museum, rail museum, maritime museum, national museum, national park, national archive, national library, city council, town council, county council, city hall, city guide, town hall
state university, city university, technical university, university press, university library, high school, primary school, music school, language school, school library, school board, summer school, night school, open courses, online courses, free courses, language courses, course notes, lecture notes, study guide, study group, student union, student news, student housing
math notes, math club, math problems, physics forum, physics notes, physics lab, chemistry lab, chemistry notes, biology lab, biology notes, research lab, research papers, research institute, research group, research data, ocean research, climate research, climate data, climate report, energy research, space research, space telescope, star maps, star charts
medical center, medical journal, medical research, medical school, health advice, health center, health service, public health, mental health, child health, health research, heart health, city hospital, children hospital, dental clinic, family doctor, nursing school, first aid, blood donors, patient support
law review, law school, law library, law firm, legal advice, legal aid, court records, government data, government services, public records, public transport, public radio, public works, public service, tax office, tax advice, land registry, census data, open data, open government, open access, open archive
travel guide, travel blog, travel notes, travel photos, travel maps, rail travel, train times, bus times, airport guide, hotel guide, hiking trails, hiking club, mountain guide, mountain club, island guide, walking tours, city tours, bike tours, road maps, street maps, camp sites, ski reports
food recipes, family recipes, bread recipes, soup recipes, vegan recipes, cooking school, cooking blog, kitchen notes, cheese shop, tea house, coffee house, coffee roasters, wine guide, garden tips, garden club, garden center, garden plants, rose garden, botanic garden, seed catalog, plant guide, tree guide
farm market, farm shop, farm news, dairy farm, family farm, fruit farm, horse farm, sheep farm, wind farm, solar farm, organic farm, farm machinery, farm school, farmers union, farmers market, fish market, flower market, flower shop, local shop, village shop, book shop, toy shop, bike shop, music shop, tool shop, craft shop
book reviews, book club, book fair, book store, rare books, used books, comic books, poetry magazine, short stories, family stories, children stories, film critic, film reviews, film festival, film archive, movie reviews, theater tickets, theater club, opera house, music theory, music reviews, music archive, folk music, jazz club, piano lessons, guitar lessons, choir notes, video lessons, video archive
sports results, sports club, sports news, sports science, football club, football results, cricket scores, tennis club, swimming club, running club, rowing club, chess club, chess games, board games, word games, puzzle games, card games, game reviews, game design, game developers, sailing club, yoga studio
developer docs, developer blog, developer forum, code examples, code review, code library, software manual, software docs, software library, open source, open source software, free software, free software directory, linux wiki, linux forum, linux kernel, python tutorial, python docs, python packages, java docs, web standards, web design, web archive, data tables, data science, data archive, database docs, network tools, server manual, server docs, mobile phones, mobile developers
project blog, project page, project wiki, help pages, help center, help desk, user manual, user guide, user group, user forum, mailing list archive, email help, download docs, account help, online encyclopedia, online dictionary, online atlas, online library, online museum, online tutorial, free dictionary, free encyclopedia, free library, free lessons, language lessons, language forum, word origins, grammar guide
car repair, car reviews, car club, bike parts, bike repair, boat repair, phone repair, watch repair, shoe repair, house plans, house repair, house history, home repair, home page, wood working, metal working, water works, water quality, water board, bird watching, bird guide, butterfly guide, dog training, dog rescue, cat rescue, animal shelter, animal hospital, pet care
company site, company history, company news, team page, team blog, annual report, job board, job center, event calendar, tech talk, tech news, tech blog, tech reviews, credit union, savings bank, bank history, money museum, business school, business review, trade union, trade journal, insurance guide, pension advice, consumer advice, consumer reviews, hair salon, rail track, running track, track cycling, card making, gift shop, gift ideas, wedding photos, church history, youth club, youth orchestra, fire service, post office, village hall, community center, community garden, charity shop
"""


def labelled_names(spark: SparkSession) -> DataFrame:
    """The names, their words separated by spaces, and whether to block them (``name``, ``blocked``)."""
    rows = {(name.strip(), label) for text, label in ((BLOCKED, True), (ALLOWED, False)) for name in re.split(r"[,\n]", text) if name.strip()}
    return spark.createDataFrame(sorted(rows), "name string, blocked boolean")
