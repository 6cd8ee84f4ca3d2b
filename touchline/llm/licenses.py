"""License scans with ordered signature rules.

A keyword test on the raw text decides which texts are scanned at all, and each
rule's own keyword whether its pattern runs. Patterns match whole words of the
lower-cased text. A finding inside a longer one of the same or a better priority
is suppressed, except for the phrases in BASE, which always count.

NULL and empty texts have no words and no findings; every row gives one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# priority (1 is best), keyword, label, pattern over words with single spaces; @ stands for
# an SPDX tag before the name, or for a place further on in the tag's expression
SIGNATURES = r"""
1 affero   agpl-3.0      gnu affero general public license( as published by the free software foundation)?( either)?( version| v)? ?3
2 affero   agpl          gnu affero general public license
1 lesser   lgpl-2.1      gnu lesser general public license( as published by the free software foundation)?( either)?( version| v)? ?2 1
1 lesser   lgpl-3.0      gnu lesser general public license( as published by the free software foundation)?( either)?( version| v)? ?3
2 lesser   lgpl          gnu lesser general public license
1 library  lgpl-2.0      gnu library general public license( version| v)? ?2
1 general  gpl-2.0       gnu general public license( as published by the free software foundation)?( either)?( version| v)? ?2
1 general  gpl-3.0       gnu general public license( as published by the free software foundation)?( either)?( version| v)? ?3
1 apache   apache-2.0    apache license( version| v)? ?2( 0)?
1 apache   apache-1.1    apache (software )?license( version| v)? ?1 1
2 apache   apache        apache software license
1 cc       cc-by-nc-sa   cc by nc sa( [1-4] [05])?
1 cc       cc-by-nc-nd   cc by nc nd( [1-4] [05])?
1 cc       cc-by-nc      cc by nc( [1-4] [05])?
1 cc       cc-by-nd      cc by nd( [1-4] [05])?
1 cc       cc-by-sa      cc by sa( [1-4] [05])?
1 cc       cc-by-4.0     cc by 4 0
1 cc       cc-by-3.0     cc by 3 0
1 cc0      cc0-1.0       cc0( 1 0)?( universal)?
1 commons  cc-by-nc-sa   creative commons attribution non ?commercial share ?alike
1 commons  cc-by-nc-nd   creative commons attribution non ?commercial no ?deriv(ative)?s
2 commons  cc-by-nc      creative commons attribution non ?commercial
2 commons  cc-by-sa      creative commons attribution share ?alike
2 commons  cc-by-nd      creative commons attribution no ?deriv(ative)?s
3 commons  cc-by         creative commons attribution
4 commons  cc            creative commons license
1 mit      mit           (released|licensed|distributed) under the( terms of the)? mit license
2 granted  mit           permission is hereby granted free of charge to any person obtaining a copy
1 bsd      bsd-2-clause  (simplified bsd|bsd 2 clause|2 clause bsd)( license)?
1 bsd      bsd-3-clause  (new bsd|modified bsd|bsd 3 clause|3 clause bsd)( license)?
1 bsd      bsd-4-clause  (original bsd|bsd 4 clause|4 clause bsd)( license)?
2 bsd      bsd           bsd license
2 binary   bsd           redistribution and use in source and binary forms with or without modification
1 mozilla  mpl-2.0       mozilla public license( version| v)? ?2( 0)?
1 mozilla  mpl-1.1       mozilla public license( version| v)? ?1 1
2 mozilla  mpl           mozilla public license
1 eclipse  epl-2.0       eclipse public license( version| v)? ?2( 0)?
1 eclipse  epl-1.0       eclipse public license( version| v)? ?1( 0)?
2 eclipse  epl           eclipse public license
1 european eupl-1.2      european union public licen[cs]e( version| v)? ?1 2
2 european eupl          european union public licen[cs]e
1 boost    bsl-1.0       boost software license( version 1 0)?
1 isc      isc           isc license
1 zlib     zlib          zlib( libpng)? license
1 artistic artistic-2.0  artistic license( version)? 2( 0)?
2 artistic artistic      artistic license
1 python   psf-2.0       python software foundation license( version 2)?
1 open     odbl-1.0      open (data commons open )?database license
1 open     ofl-1.1       (sil )?open font license( version 1 1)?
1 free     gfdl          gnu free documentation license
1 common   cddl-1.0      common development and distribution license
1 what     wtfpl         do what the fuck you want to public license
1 unlicense unlicense    unlicense
1 gpl      agpl-3.0     (gnu )?agpl ?(v|version )?3( 0)?( only| or later)?
1 gpl      lgpl-2.0     (gnu )?lgpl ?(v|version )?2( 0)?( only| or later)?
1 gpl      lgpl-2.1     (gnu )?lgpl ?(v|version )?2 1( only| or later)?
1 gpl      lgpl-3.0     (gnu )?lgpl ?(v|version )?3( 0)?( only| or later)?
1 gpl      gpl-1.0      (gnu )?gpl ?(v|version )?1( 0)?( only| or later)?
1 gpl      gpl-2.0      (gnu )?gpl ?(v|version )?2( 0)?( only| or later)?
1 gpl      gpl-3.0      (gnu )?gpl ?(v|version )?3( 0)?( only| or later)?
2 gpl      agpl         (gnu )?agpl
2 gpl      lgpl         (gnu )?lgpl
2 gpl      gpl          (gnu )?gpl
1 general  gpl-1.0      gnu general public license( as published by the free software foundation)?( either)?( version| v)? ?1
1 apache   apache-2.0   apache ?(v|version )?2( 0)?
1 apache   apache-2.0   apache org licenses license 2 0
1 apache   apache-1.0   apache (software )?license( version| v)? ?1 0
1 compliance apache-2.0 you may not use this file except in compliance with the license
1 mpl      mpl-1.1      mpl ?(v|version )?1 1
1 mpl      mpl-2.0      mpl ?(v|version )?2( 0)?
1 mpl      mpl-2.0      if a copy of the mpl was not distributed with this file
1 mozilla  mpl-1.0      mozilla public license( version| v)? ?1 0
1 epl      epl-1.0      epl ?(v|version )?1( ?0)?
1 epl      epl-2.0      epl ?(v|version )?2( ?0)?
1 eupl     eupl-1.1     eupl ?(v|version )?1 1
1 eupl     eupl-1.2     eupl ?(v|version )?1 2
1 european eupl-1.1     european union public licen[cs]e( version| v)? ?1 1
1 cddl     cddl-1.0     cddl ?(v|version )?1 0
1 cddl     cddl-1.1     cddl ?(v|version )?1 1
1 common   cddl-1.1     common development and distribution license( version| v)? ?1 1
1 common   cpl-1.0      common public license( version| v)? ?1 0
1 common   cpal-1.0     common public attribution license
1 notice   mit          the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
1 opensource mit        opensource org licenses? mit( license)?
1 mit      mit          (the )?(mit|expat) licen[cs]ed?
1 expat    mit          expat license
1 x11      x11          x11 license
1 fee      isc          permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
1 fee      0bsd         permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted the software
1 bsd      0bsd         (zero clause bsd|bsd zero clause|0 clause bsd)( license)?
1 endorse  bsd-3-clause neither the names? of( [^ ]+){1,12} nor the names of (its|their|the) contributors may be used to endorse
1 advertising bsd-4-clause all advertising materials mentioning features or use of this software must display
2 retain   bsd          redistributions of source code must retain the above copyright notice
1 organization bsl-1.0  permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
1 altered  zlib         altered source versions must be plainly marked as such
1 unencumbered unlicense this is free and unencumbered software( released into the public domain)?
1 wtfpl    wtfpl        wtfpl
1 commons  cc-by-4.0    creative commons attribution 4 0( international)?
1 commons  cc-by-3.0    creative commons attribution 3 0( unported)?
1 commons  cc-by-2.5    creative commons attribution 2 5( generic)?
1 commons  cc-by-2.0    creative commons attribution 2 0( generic)?
1 commons  cc0-1.0      creative commons (zero|cc0)( v?1 0)?( universal)?
1 cc       cc-by-2.5    cc by 2 5
1 cc       cc-by-2.0    cc by 2 0
1 cc       cc-by-1.0    cc by 1 0
1 creativecommons cc-by-4.0 creativecommons org licenses by 4 0
1 creativecommons cc-by-3.0 creativecommons org licenses by 3 0
1 creativecommons cc-by-sa creativecommons org licenses by sa [1-4] [05]
1 creativecommons cc-by-nd creativecommons org licenses by nd [1-4] [05]
1 creativecommons cc-by-nc creativecommons org licenses by nc [1-4] [05]
1 creativecommons cc-by-nc-sa creativecommons org licenses by nc sa [1-4] [05]
1 creativecommons cc-by-nc-nd creativecommons org licenses by nc nd [1-4] [05]
1 creativecommons cc0-1.0 creativecommons org publicdomain zero 1 0
1 academic afl-3.0      academic free license( version| v)? ?3( 0)?
2 academic afl          academic free license
1 open     osl-3.0      open software license( version| v)? ?3( 0)?
2 open     osl          open software license
1 open     odc-by-1.0   open data commons attribution license
1 open     pddl-1.0     open data commons public domain dedication
1 open     ogl-uk-3.0   open government licen[cs]e( version| v)? ?3( 0)?
1 openssl  openssl      openssl license
1 php      php-3.01     php license( version| v)? ?3 01
2 php      php          php license
1 ruby     ruby         ruby license
1 microsoft ms-pl       microsoft public license
1 microsoft ms-rl       microsoft reciprocal license
1 elastic  elastic-2.0  elastic license( version| v)? ?2( 0)?
1 server   sspl-1.0     server side public license
1 business busl-1.1     business source license( version| v)? ?1 1
1 universal upl-1.0     universal permissive license
1 postgresql postgresql postgresql licen[cs]e
1 latex    lppl         latex project public license
1 apple    apsl-2.0     apple public source license( version| v)? ?2( 0)?
1 mulan    mulanpsl-2.0 mulan (permissive software license|psl) ?v?2
1 cecill   cecill-2.1   cecill( free software license agreement)?( version| v)? ?2 1
1 educational ecl-2.0   educational community license( version| v)? ?2( 0)?
1 illinois ncsa         university of illinois ncsa open source license
1 zope     zpl-2.1      zope public license( version| v)? ?2 1
1 ibm      ipl-1.0      ibm public license
1 beer     beerware     beer ?ware license
1 vim      vim          vim license
1 sleepycat sleepycat   sleepycat license
1 spdx     0bsd         @0bsd
1 spdx     aal          @aal
1 spdx     afl-1.1      @afl 1 1
1 spdx     afl-1.2      @afl 1 2
1 spdx     afl-2.0      @afl 2 0
1 spdx     afl-2.1      @afl 2 1
1 spdx     afl-3.0      @afl 3 0
1 spdx     agpl-1.0     @agpl 1 0( only| or later)?
1 spdx     agpl-3.0     @agpl 3 0( only| or later)?
1 spdx     aladdin      @aladdin
1 spdx     antlr-pd     @antlr pd
1 spdx     apache-1.0   @apache 1 0
1 spdx     apache-1.1   @apache 1 1
1 spdx     apache-2.0   @apache 2 0
1 spdx     apl-1.0      @apl 1 0
1 spdx     apsl-1.0     @apsl 1 0
1 spdx     apsl-1.1     @apsl 1 1
1 spdx     apsl-1.2     @apsl 1 2
1 spdx     apsl-2.0     @apsl 2 0
1 spdx     artistic-1.0 @artistic 1 0
1 spdx     artistic-1.0-perl @artistic 1 0 perl
1 spdx     artistic-2.0 @artistic 2 0
1 spdx     beerware     @beerware
1 spdx     bittorrent-1.1 @bittorrent 1 1
1 spdx     blueoak-1.0.0 @blueoak 1 0 0
1 spdx     bsd-1-clause @bsd 1 clause
1 spdx     bsd-2-clause @bsd 2 clause
1 spdx     bsd-2-clause-patent @bsd 2 clause patent
1 spdx     bsd-3-clause @bsd 3 clause
1 spdx     bsd-3-clause-clear @bsd 3 clause clear
1 spdx     bsd-3-clause-lbnl @bsd 3 clause lbnl
1 spdx     bsd-4-clause @bsd 4 clause
1 spdx     bsd-4-clause-uc @bsd 4 clause uc
1 spdx     bsd-source-code @bsd source code
1 spdx     bsl-1.0      @bsl 1 0
1 spdx     busl-1.1     @busl 1 1
1 spdx     bzip2-1.0.6  @bzip2 1 0 6
1 spdx     cal-1.0      @cal 1 0
1 spdx     catosl-1.1   @catosl 1 1
1 spdx     cc-pddc      @cc pddc
1 spdx     cc0-1.0      @cc0 1 0
1 spdx     cddl-1.0     @cddl 1 0
1 spdx     cddl-1.1     @cddl 1 1
1 spdx     cdla-permissive-1.0 @cdla permissive 1 0
1 spdx     cdla-permissive-2.0 @cdla permissive 2 0
1 spdx     cdla-sharing-1.0 @cdla sharing 1 0
1 spdx     cecill-1.0   @cecill 1 0
1 spdx     cecill-1.1   @cecill 1 1
1 spdx     cecill-2.0   @cecill 2 0
1 spdx     cecill-2.1   @cecill 2 1
1 spdx     cecill-b     @cecill b
1 spdx     cecill-c     @cecill c
1 spdx     cern-ohl-1.2 @cern ohl 1 2
1 spdx     cern-ohl-p-2.0 @cern ohl p 2 0
1 spdx     cern-ohl-s-2.0 @cern ohl s 2 0
1 spdx     cern-ohl-w-2.0 @cern ohl w 2 0
1 spdx     clartistic   @clartistic
1 spdx     cnri-python  @cnri python
1 spdx     cpal-1.0     @cpal 1 0
1 spdx     cpl-1.0      @cpl 1 0
1 spdx     cpol-1.02    @cpol 1 02
1 spdx     cua-opl-1.0  @cua opl 1 0
1 spdx     curl         @curl
1 spdx     d-fsl-1.0    @d fsl 1 0
1 spdx     ecl-1.0      @ecl 1 0
1 spdx     ecl-2.0      @ecl 2 0
1 spdx     efl-1.0      @efl 1 0
1 spdx     efl-2.0      @efl 2 0
1 spdx     elastic-2.0  @elastic 2 0
1 spdx     entessa      @entessa
1 spdx     epl-1.0      @epl 1 0
1 spdx     epl-2.0      @epl 2 0
1 spdx     eudatagrid   @eudatagrid
1 spdx     eupl-1.0     @eupl 1 0
1 spdx     eupl-1.1     @eupl 1 1
1 spdx     eupl-1.2     @eupl 1 2
1 spdx     fair         @fair
1 spdx     frameworx-1.0 @frameworx 1 0
1 spdx     fsfap        @fsfap
1 spdx     fsful        @fsful
1 spdx     ftl          @ftl
1 spdx     gfdl-1.1     @gfdl 1 1( only| or later)?
1 spdx     gfdl-1.2     @gfdl 1 2( only| or later)?
1 spdx     gfdl-1.3     @gfdl 1 3( only| or later)?
1 spdx     gpl-1.0      @gpl 1 0( only| or later)?
1 spdx     gpl-2.0      @gpl 2 0( only| or later)?
1 spdx     gpl-3.0      @gpl 3 0( only| or later)?
1 spdx     hpnd         @hpnd
1 spdx     icu          @icu
1 spdx     ijg          @ijg
1 spdx     imagemagick  @imagemagick
1 spdx     info-zip     @info zip
1 spdx     intel        @intel
1 spdx     ipa          @ipa
1 spdx     ipl-1.0      @ipl 1 0
1 spdx     isc          @isc
1 spdx     json         @json
1 spdx     lal-1.3      @lal 1 3
1 spdx     lgpl-2.0     @lgpl 2 0( only| or later)?
1 spdx     lgpl-2.1     @lgpl 2 1( only| or later)?
1 spdx     lgpl-3.0     @lgpl 3 0( only| or later)?
1 spdx     libpng       @libpng
1 spdx     libpng-2.0   @libpng 2 0
1 spdx     libtiff      @libtiff
1 spdx     liliq-p-1.1  @liliq p 1 1
1 spdx     lpl-1.02     @lpl 1 02
1 spdx     lppl-1.0     @lppl 1 0
1 spdx     lppl-1.1     @lppl 1 1
1 spdx     lppl-1.2     @lppl 1 2
1 spdx     lppl-1.3a    @lppl 1 3a
1 spdx     lppl-1.3c    @lppl 1 3c
1 spdx     miros        @miros
1 spdx     mit          @mit
1 spdx     mit-0        @mit 0
1 spdx     mit-cmu      @mit cmu
1 spdx     mit-modern-variant @mit modern variant
1 spdx     motosoto     @motosoto
1 spdx     mpl-1.0      @mpl 1 0
1 spdx     mpl-1.1      @mpl 1 1
1 spdx     mpl-2.0      @mpl 2 0
1 spdx     ms-pl        @ms pl
1 spdx     ms-rl        @ms rl
1 spdx     mulanpsl-1.0 @mulanpsl 1 0
1 spdx     mulanpsl-2.0 @mulanpsl 2 0
1 spdx     multics      @multics
1 spdx     nasa-1.3     @nasa 1 3
1 spdx     naumen       @naumen
1 spdx     ncsa         @ncsa
1 spdx     ngpl         @ngpl
1 spdx     nosl         @nosl
1 spdx     npl-1.0      @npl 1 0
1 spdx     npl-1.1      @npl 1 1
1 spdx     nposl-3.0    @nposl 3 0
1 spdx     ntp          @ntp
1 spdx     oclc-2.0     @oclc 2 0
1 spdx     odbl-1.0     @odbl 1 0
1 spdx     odc-by-1.0   @odc by 1 0
1 spdx     ofl-1.0      @ofl 1 0
1 spdx     ofl-1.1      @ofl 1 1
1 spdx     ogl-uk-3.0   @ogl uk 3 0
1 spdx     ogtsl        @ogtsl
1 spdx     oldap-2.8    @oldap 2 8
1 spdx     openssl      @openssl
1 spdx     oset-pl-2.1  @oset pl 2 1
1 spdx     osl-1.0      @osl 1 0
1 spdx     osl-2.0      @osl 2 0
1 spdx     osl-2.1      @osl 2 1
1 spdx     osl-3.0      @osl 3 0
1 spdx     pddl-1.0     @pddl 1 0
1 spdx     php-3.0      @php 3 0
1 spdx     php-3.01     @php 3 01
1 spdx     polyform-noncommercial-1.0.0 @polyform noncommercial 1 0 0
1 spdx     polyform-small-business-1.0.0 @polyform small business 1 0 0
1 spdx     postgresql   @postgresql
1 spdx     psf-2.0      @psf 2 0
1 spdx     python-2.0   @python 2 0
1 spdx     qpl-1.0      @qpl 1 0
1 spdx     rpl-1.1      @rpl 1 1
1 spdx     rpl-1.5      @rpl 1 5
1 spdx     rpsl-1.0     @rpsl 1 0
1 spdx     rscpl        @rscpl
1 spdx     ruby         @ruby
1 spdx     sgi-b-2.0    @sgi b 2 0
1 spdx     simpl-2.0    @simpl 2 0
1 spdx     sissl        @sissl
1 spdx     sleepycat    @sleepycat
1 spdx     smlnj        @smlnj
1 spdx     spl-1.0      @spl 1 0
1 spdx     sspl-1.0     @sspl 1 0
1 spdx     tcl          @tcl
1 spdx     unicode-dfs-2016 @unicode dfs 2016
1 spdx     unicode-3.0  @unicode 3 0
1 spdx     unlicense    @unlicense
1 spdx     upl-1.0      @upl 1 0
1 spdx     vim          @vim
1 spdx     vsl-1.0      @vsl 1 0
1 spdx     w3c          @w3c
1 spdx     watcom-1.0   @watcom 1 0
1 spdx     wtfpl        @wtfpl
1 spdx     x11          @x11
1 spdx     xnet         @xnet
1 spdx     ypl-1.1      @ypl 1 1
1 spdx     zend-2.0     @zend 2 0
1 spdx     zlib         @zlib
1 spdx     zlib-acknowledgement @zlib acknowledgement
1 spdx     zpl-2.0      @zpl 2 0
1 spdx     zpl-2.1      @zpl 2 1
3 domain   public-domain (released into|dedicated to|in) the public domain
5 reserved proprietary   all rights reserved
"""
GATE = r"(?i)licen[cs]e|permission|redistribution|creative|public|reserved|cc0|cc[^0-9a-z]+by|\b[23] clause|bsd|gpl|apache|mpl|epl|eupl|cddl|wtfpl|cecill|mulan|altered|redistributions|unencumbered|compliance|advertising|endorse"
TAG = "(?:spdx license identifier |(?<= \uE000(?:or|and) ))"
# Links between the names of one identifier line, however many; each is marked, so that a name is known by the link before it.
LINK = r"(spdx-license-identifier:[ (]*|(?!^)\G)([a-z0-9.+:-]+(?: with [a-z0-9.-]+)?[ )]+)(or|and)([ (]+)(?!later|any)"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _rules() -> Column:
    """All signatures by keyword, so that each is looked for once; base phrases have priority 0."""
    rows = [("0", phrase.split()[0], label, phrase) for phrase, label in BASE.items()]
    rows += [tuple(line.split(None, 3)) for line in SIGNATURES.strip().splitlines()]
    by_word: dict[str, list[Column]] = {}
    for p, word, label, rx in rows:
        by_word.setdefault(word, []).append(F.struct(
            F.lit(int(p)).alias("priority"), F.lit(label).alias("label"), F.lit(f" (?:{rx.replace('@', TAG)})(?= )").alias("pattern")))
    return F.array(*[F.struct(F.lit(word).alias("keyword"), F.array(*rules).alias("rules")) for word, rules in by_word.items()])


def _spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def _findings(words: Column, rule: Column) -> Column:
    """Where one rule matches, as word positions, end exclusive."""
    steps = F.zip_with(
        F.split(words, rule["pattern"], -1), F.regexp_extract_all(words, rule["pattern"], F.lit(0)),
        lambda gap, hit: F.struct(_spaces(gap).alias("gap"), _spaces(hit).alias("hit")))
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    walked = F.aggregate(
        F.filter(steps, lambda s: s["hit"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda done, s: F.struct(
            (done["at"] + s["gap"] + s["hit"]).alias("at"),
            F.concat(done["found"], F.array(F.struct(
                (done["at"] + s["gap"]).alias("start"), (done["at"] + s["gap"] + s["hit"]).alias("end")))).alias("found")))
    return F.transform(walked["found"], lambda f: F.struct(
        f["start"].alias("start"), f["end"].alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, all findings and those that no better one contains."""
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, _LETTERS, _LETTERS.lower())
    lower = F.when(F.contains(lower, F.lit("spdx-")), F.regexp_replace(lower, LINK, "$1$2\uE000$3$4")).otherwise(lower)
    words = F.concat(F.lit(" "), F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))
    words = F.regexp_replace(words, "^ {2,}| {2,}$", " ")
    gated = docs.select(
        "doc_id", F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"),
        F.when(text.rlike(GATE), words).alias("words"))
    rules = F.flatten(F.transform(F.filter(_rules(), lambda k: F.contains(F.col("words"), k["keyword"])), lambda k: k["rules"]))
    found = F.flatten(F.transform(rules, lambda r: _findings(F.col("words"), r)))
    none = F.expr("cast(array() as array<struct<start:int,end:int,priority:int,label:string>>)")
    kept = F.filter("found", lambda f: (f["priority"] > 0) & ~F.exists("widest", lambda g: (
        (g["priority"] <= f["priority"]) & (g["start"] <= f["start"]) & (g["end"] >= f["end"]) & (g["end"] - g["start"] > f["end"] - f["start"]))))
    return (
        gated.withColumn("found", F.when(F.col("words").isNull(), none).otherwise(found)).drop("words")
        .withColumn("widest", F.filter("found", lambda f: f["priority"] > 0))
        .withColumn("kept", kept).drop("widest")
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Base phrases, labels and a confidence of every document."""
    base = F.filter("found", lambda f: f["priority"] == 0)
    labels = lambda found: F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"])))
    joined = lambda found: F.concat_ws(",", labels(found))
    best = F.array_min(F.transform(F.concat(base, F.col("kept")), lambda f: f["priority"]))
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["start"])).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("kept"))).alias("labels"),
        F.coalesce(1.0 - best / 10.0, F.lit(0.0)).alias("score"))
