"""Song play star schema: a fact table of plays with user, song, artist and time dimensions.

The event log identifies a song only by title, artist and length, so each load must choose how to join plays
to the catalogue and how to handle unmatched plays. The four jobs use different strategies:

=============  ==============================  ================  ================  ==============
job            join keys                       no match          multiple matches  fact ID
=============  ==============================  ================  ================  ==============
``rowstore``   title, artist, exact length     kept              lowest ID         1, 2, 3, ...
``warehouse``  title, artist                   dropped           all, distinct     0, 1, 2, ...
``lake``       title, artist                   dropped           all               unique, sparse
``scheduled``  title, artist, whole seconds    kept              all               content hash
=============  ==============================  ================  ================  ==============
"""
