"""TrueSkill ratings of answerers per tag (Herbrich, Minka and Graepel, 2006).

A contest produces up to two matches. In the first, the accepted answerer beats the asker. The second is a
free-for-all between all entries in rank order, where adjacent entries of equal rank draw.
"""
